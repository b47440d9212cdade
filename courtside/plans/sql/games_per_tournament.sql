-- Per home or away name before 2021-09-01: mean games per tournament entered.
WITH b AS (
  SELECT * FROM appearances
  WHERE event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'),
g AS (
  SELECT game_id, max(event_name) AS event_name, max(home_team) AS home_team,
         max(away_team) AS away_team, max(winner) AS winner
  FROM b GROUP BY game_id),
sides AS (
  SELECT game_id, event_name, team, coalesce(winner = team, false) AS won
  FROM (SELECT *, unnest(CASE WHEN home_team IS NOT DISTINCT FROM away_team THEN [home_team]
                              ELSE [home_team, away_team] END) AS team
        FROM g)),
by_event AS (
  SELECT team, event_name, count(*) AS games, count(*) FILTER (WHERE won) AS wins
  FROM sides GROUP BY team, event_name)
SELECT team AS team_name, coalesce(avg(games), 0.0) AS games_per_tournament
FROM by_event GROUP BY team
