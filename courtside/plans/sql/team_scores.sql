-- Per game and team name: summed leave-one-out net wins and rankings of its distinct players.
WITH v AS (
  SELECT player_id, game_id, team_name, min(ranking_points) AS r,
         min(CASE WHEN (is_home = 1 AND won_by = 'Home') OR (is_home = 0 AND won_by = 'Away')
                  THEN 1 ELSE -1 END) AS n
  FROM appearances
  GROUP BY player_id, game_id, team_name),
t AS (SELECT player_id, sum(r) AS rt, sum(n) AS nt FROM v GROUP BY player_id)
SELECT v.game_id, v.team_name, CAST(sum(t.nt - v.n) AS BIGINT) AS net_wins_score,
       round(sum(round(t.rt - v.r, 6)), 6) AS ranking_score
FROM v JOIN t USING (player_id)
GROUP BY v.game_id, v.team_name
