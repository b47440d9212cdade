-- Confusion counts of the ranking heuristic's picks, a hit counting as a true positive and a
-- true negative, and the ratios they give.
WITH v AS (
  SELECT player_id, game_id, team_name, min(ranking_points) AS r, min(CASE WHEN (is_home = 1 AND won_by = 'Home') OR (is_home = 0 AND won_by = 'Away') THEN 1 ELSE -1 END) AS n
  FROM appearances GROUP BY player_id, game_id, team_name),
t AS (SELECT player_id, sum(r) AS rt, sum(n) AS nt FROM v GROUP BY player_id),
s AS (
  SELECT v.game_id, v.team_name, round(sum(round(t.rt - v.r, 6)), 6) AS score
  FROM v JOIN t ON v.player_id = t.player_id GROUP BY v.game_id, v.team_name),
p AS (
  SELECT game_id, team_name AS pick, score FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id
                                 ORDER BY -score ASC NULLS FIRST,
                                          team_name ASC NULLS FIRST) AS k
    FROM s)
  WHERE k = 1),
f AS (SELECT game_id, max(winner) AS winner FROM appearances GROUP BY game_id),
graded AS (
  SELECT p.game_id, p.pick, p.score, coalesce(p.pick = f.winner, false) AS hit
  FROM p LEFT JOIN f ON p.game_id = f.game_id)
, c AS (SELECT count(*) FILTER (WHERE hit) AS tp, count(*) FILTER (WHERE NOT hit) AS fp FROM graded),
r AS (SELECT tp, fp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p FROM c)
SELECT tp, tp AS tn, fp, fp AS fn, p AS precision, p AS recall, p AS true_negative_rate,
       CASE WHEN tp + fp > 0 THEN (tp + tp) / ((tp + fp) * 2) END AS accuracy,
       CASE WHEN p + p <> 0 THEN 2 * p * p / (p + p) END AS f_score
FROM r
