-- Per distinct (player, game, team): the player's ranking points and net wins over all of
-- their other triples.
WITH v AS (
  SELECT player_id, game_id, team_name, min(ranking_points) AS r, min(CASE WHEN (is_home = 1 AND won_by = 'Home') OR (is_home = 0 AND won_by = 'Away') THEN 1 ELSE -1 END) AS n
  FROM appearances GROUP BY player_id, game_id, team_name),
t AS (SELECT player_id, sum(r) AS rt, sum(n) AS nt FROM v GROUP BY player_id)
SELECT v.player_id, v.game_id, v.team_name, round(t.rt - v.r, 6) AS loo,
       CAST(t.nt - v.n AS BIGINT) AS net_loo
FROM v JOIN t ON v.player_id = t.player_id
