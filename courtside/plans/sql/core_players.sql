-- Each team name's four most listed players at its latest start in the 365 days before
-- 2021-09-01, ties by player id, with their row count and smallest ranking.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'
    AND team_name IS NOT NULL),
l AS (SELECT team_name, max(event_start) AS s FROM w GROUP BY team_name),
latest AS (SELECT w.* FROM w JOIN l ON w.team_name = l.team_name AND w.event_start = l.s),
counted AS (
  SELECT team_name, player_id, count(*) AS n, min(ranking_points) AS ranking_points
  FROM latest GROUP BY team_name, player_id)
SELECT team_name, rk AS rank, player_id, n AS rows, ranking_points FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY team_name
                                    ORDER BY n DESC, player_id ASC NULLS FIRST) AS INTEGER) AS rk
  FROM counted)
WHERE rk <= 4
