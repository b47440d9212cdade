-- Sorted distinct players per game and exact team name.
SELECT game_id, team_name,
       coalesce(list_sort(list(DISTINCT player_id) FILTER (WHERE player_id IS NOT NULL)),
                []::VARCHAR[]) AS players
FROM appearances
GROUP BY game_id, team_name
