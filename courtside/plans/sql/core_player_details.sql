-- Name and ranking of each team's four most listed players at its latest start in the 365
-- days before 2021-09-01, once per team and player.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'
    AND team_name IS NOT NULL),
l AS (SELECT team_name, max(event_start) AS s FROM w GROUP BY team_name),
latest AS (
  SELECT w.* FROM w JOIN l ON w.team_name = l.team_name AND w.event_start = l.s),
counted AS (
  SELECT team_name, player_id, count(*) AS n, min(ranking_points) AS ranking_points
  FROM latest GROUP BY team_name, player_id),
core AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team_name
                                 ORDER BY n DESC, player_id ASC NULLS FIRST) AS rk
    FROM counted)
  WHERE rk <= 4),
names AS (
  SELECT team_name, player_id, first_name, last_name FROM (
    SELECT team_name, player_id, first_name, last_name,
           row_number() OVER (PARTITION BY team_name, player_id
                              ORDER BY first_name ASC NULLS FIRST,
                                       last_name ASC NULLS FIRST) AS k
    FROM latest)
  WHERE k = 1)
SELECT core.team_name, core.player_id, names.first_name, names.last_name, core.ranking_points
FROM core JOIN names ON core.team_name = names.team_name AND core.player_id = names.player_id
