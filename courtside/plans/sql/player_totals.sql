-- Per player: distinct games, summed signed results and summed rankings, each distinct
-- (player, game, team) counted once.
WITH v AS (
  SELECT player_id, game_id, team_name, min(ranking_points) AS r,
         min(CASE WHEN (is_home = 1 AND won_by = 'Home') OR (is_home = 0 AND won_by = 'Away')
                  THEN 1 ELSE -1 END) AS n
  FROM appearances
  GROUP BY player_id, game_id, team_name)
SELECT player_id, count(DISTINCT game_id) AS games, CAST(sum(n) AS BIGINT) AS net_wins, round(sum(r), 6) AS ranking_total
FROM v
GROUP BY player_id
