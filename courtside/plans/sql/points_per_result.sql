-- Per home or away name before 2021-09-01: own points in wins and in losses. For each side the
-- mean over the rows of those games is truncated to a whole number (0 when missing), then the
-- home and away means are halved.
WITH r AS (
  SELECT home_points, away_points, home_team = team AS home, away_team = team AS away,
         winner = team AS won, loser = team AS lost, team
  FROM (SELECT *, unnest(CASE WHEN home_team IS NOT DISTINCT FROM away_team THEN [home_team]
                              ELSE [home_team, away_team] END) AS team
        FROM appearances
        WHERE event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00')),
m AS (
  SELECT team,
    coalesce(CAST(trunc(avg(CASE WHEN home AND won THEN home_points END)) AS BIGINT), 0) AS hw,
    coalesce(CAST(trunc(avg(CASE WHEN away AND won THEN away_points END)) AS BIGINT), 0) AS aw,
    coalesce(CAST(trunc(avg(CASE WHEN home AND lost THEN home_points END)) AS BIGINT), 0) AS hl,
    coalesce(CAST(trunc(avg(CASE WHEN away AND lost THEN away_points END)) AS BIGINT), 0) AS al
  FROM r GROUP BY team)
SELECT team AS team_name, (hw + aw) / 2 AS points_per_win, (hl + al) / 2 AS points_per_loss
FROM m
