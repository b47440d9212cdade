-- Per team name: mean ranking over all its rows at its latest start in the 365 days before
-- 2021-09-01.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'
    AND team_name IS NOT NULL),
l AS (SELECT team_name, max(event_start) AS s FROM w GROUP BY team_name)
SELECT w.team_name, coalesce(round(avg(ranking_points), 6), 0.0) AS ranking_mean
FROM w JOIN l ON w.team_name = l.team_name AND w.event_start = l.s
GROUP BY w.team_name
