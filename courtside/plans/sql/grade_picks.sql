-- The ranking heuristic's pick per game: the side whose distinct players hold the most
-- ranking points in their other games (ties to the smaller name), graded against the winner.
WITH v AS (
  SELECT player_id, game_id, team_name, min(ranking_points) AS r
  FROM appearances GROUP BY player_id, game_id, team_name),
t AS (SELECT player_id, sum(r) AS rt FROM v GROUP BY player_id),
s AS (
  SELECT v.game_id, v.team_name, round(sum(round(t.rt - v.r, 6)), 6) AS score
  FROM v JOIN t USING (player_id) GROUP BY v.game_id, v.team_name),
p AS (
  SELECT game_id, team_name AS pick FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY -score ASC NULLS FIRST,
                                          team_name ASC NULLS FIRST) AS k
    FROM s)
  WHERE k = 1),
f AS (SELECT game_id, max(winner) AS winner FROM appearances GROUP BY game_id)
SELECT p.game_id, p.pick, f.winner, coalesce(p.pick = f.winner, false) AS hit
FROM p LEFT JOIN f ON p.game_id = f.game_id
