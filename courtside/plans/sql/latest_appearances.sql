-- Each team name's rows at its latest start before 2021-09-01.
WITH b AS (
  SELECT * FROM appearances
  WHERE event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00' AND team_name IS NOT NULL),
l AS (SELECT team_name, max(event_start) AS s FROM b GROUP BY team_name)
SELECT b.team_name, b.game_id, b.player_id, b.event_start, b.ranking_points
FROM b JOIN l ON b.team_name = l.team_name AND b.event_start = l.s
