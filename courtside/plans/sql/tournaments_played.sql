-- Distinct tournaments, overall and in the window's largest season, per home or away name
-- ('by_side') and per row team name ('by_team_name'), in the 365 days before 2021-09-01.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'),
both_ways AS (
  SELECT 'by_side' AS variant, team_name, event_name, season
  FROM (SELECT event_name, season,
               unnest(CASE WHEN home_team IS NOT DISTINCT FROM away_team THEN [home_team]
                           ELSE [home_team, away_team] END) AS team_name
        FROM w)
  UNION ALL
  SELECT 'by_team_name', team_name, event_name, season FROM w)
SELECT variant, team_name, count(DISTINCT event_name) AS tournaments,
       count(DISTINCT CASE WHEN coalesce(season = (SELECT max(season) FROM w), false)
                           THEN event_name END) AS season_tournaments
FROM both_ways
WHERE team_name IS NOT NULL
GROUP BY variant, team_name
