-- Wins, losses and tournaments within the window's largest season for every home or away name
-- in the 365 days before 2021-09-01.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-09-01 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'),
g AS (
  SELECT game_id, max(event_name) AS event_name, max(season) AS season,
         max(home_team) AS home_team, max(away_team) AS away_team, max(winner) AS winner,
         max(loser) AS loser
  FROM w GROUP BY game_id),
inc AS (
  SELECT *, coalesce(home_team = team OR away_team = team, false) AS is_side,
         coalesce(winner = team, false) AS is_winner, coalesce(loser = team, false) AS is_loser,
         coalesce(season = (SELECT max(season) FROM g), false) AS in_season
  FROM (SELECT *, unnest(list_distinct(list_filter([home_team, away_team, winner, loser],
                                                   lambda x: x IS NOT NULL))) AS team
        FROM g))
SELECT team AS team_name,
       count(*) FILTER (WHERE is_winner AND in_season) AS season_wins,
       count(*) FILTER (WHERE is_loser AND in_season) AS season_losses,
       count(DISTINCT CASE WHEN is_side AND in_season THEN event_name END) AS season_tournaments
FROM inc
GROUP BY team
HAVING bool_or(is_side)
