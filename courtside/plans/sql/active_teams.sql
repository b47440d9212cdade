-- Distinct names that won or lost a decided game in the 365 days before 2021-09-01.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'),
g AS (
  SELECT game_id, max(event_name) AS event_name, max(season) AS season,
         max(home_team) AS home_team, max(away_team) AS away_team, max(winner) AS winner,
         max(loser) AS loser
  FROM w GROUP BY game_id),
d AS (SELECT * FROM g WHERE coalesce(regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false))
SELECT DISTINCT team_name FROM (SELECT winner AS team_name FROM d UNION ALL SELECT loser FROM d)
WHERE team_name IS NOT NULL
