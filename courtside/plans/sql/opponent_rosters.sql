-- Every roster side paired with each other side of its game; a side alone keeps one row
-- with no opponent.
WITH r AS (
SELECT game_id, team_name,
       coalesce(list_sort(list(DISTINCT player_id) FILTER (WHERE player_id IS NOT NULL)),
                []::VARCHAR[]) AS players
FROM appearances
GROUP BY game_id, team_name)
SELECT a.game_id, a.team_name, b.team_name AS opponent, b.players AS opponent_players
FROM r a LEFT JOIN r b ON a.game_id = b.game_id AND a.team_name <> b.team_name
