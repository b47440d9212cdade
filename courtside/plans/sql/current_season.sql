-- Per home or away name in the 365 days before 2021-09-01: its own largest season and the
-- largest season of the whole window.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'),
g AS (
  SELECT game_id, max(season) AS season, max(home_team) AS home_team,
         max(away_team) AS away_team
  FROM w GROUP BY game_id),
t AS (SELECT home_team AS team_name, season FROM g UNION ALL SELECT away_team, season FROM g)
SELECT team_name, max(season) AS team_season, (SELECT max(season) FROM w) AS overall_season
FROM t
WHERE team_name IS NOT NULL
GROUP BY team_name
