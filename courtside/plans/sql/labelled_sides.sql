-- Roster sides of decided games, numbered in game and team order, with label 1.0 for the
-- side whose name is exactly the winner's.
WITH r AS (
SELECT game_id, team_name,
       coalesce(list_sort(list(DISTINCT player_id) FILTER (WHERE player_id IS NOT NULL)),
                []::VARCHAR[]) AS players
FROM appearances
GROUP BY game_id, team_name),
d AS (
  SELECT game_id, max(winner) AS winner FROM appearances GROUP BY game_id
  HAVING coalesce(regexp_matches(max(winner), '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false))
SELECT row_number() OVER (ORDER BY r.game_id ASC NULLS FIRST, r.team_name ASC NULLS FIRST)
         AS pos,
       r.game_id, r.team_name, r.players,
       CAST(CASE WHEN r.team_name = d.winner THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
FROM r JOIN d ON r.game_id = d.game_id
