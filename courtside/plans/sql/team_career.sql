-- Eleven all-time features before 2021-09-01 for every home or away name: record, record,
-- and tournaments in its own largest season, tournaments, games and wins per tournament,
-- own points in wins and losses, and the mean ranking at its latest start; all 0 for a
-- name without a win or a loss.
WITH b AS (
  SELECT * FROM appearances
  WHERE event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'),
g AS (
  SELECT game_id, max(event_name) AS event_name, max(season) AS season,
         max(home_team) AS home_team, max(away_team) AS away_team, max(winner) AS winner,
         max(loser) AS loser
  FROM b GROUP BY game_id),
inc AS (
  SELECT *, coalesce(home_team = team OR away_team = team, false) AS is_side,
         coalesce(winner = team, false) AS is_winner, coalesce(loser = team, false) AS is_loser
  FROM (SELECT *, unnest(list_distinct(list_filter([home_team, away_team, winner, loser],
                                                   lambda x: x IS NOT NULL))) AS team
        FROM g)),
own AS (SELECT team, max(season) AS team_season FROM inc WHERE is_side GROUP BY team),
counts AS (
  SELECT i.team AS team_name,
         count(*) FILTER (WHERE is_winner) AS wins,
         count(*) FILTER (WHERE is_loser) AS losses,
         count(*) FILTER (WHERE is_winner AND coalesce(i.season = o.team_season, false))
           AS season_wins,
         count(*) FILTER (WHERE is_loser AND coalesce(i.season = o.team_season, false))
           AS season_losses,
         count(DISTINCT CASE WHEN is_side AND coalesce(i.season = o.team_season, false)
                             THEN event_name END) AS season_tournaments,
         count(DISTINCT CASE WHEN is_side THEN event_name END) AS tournaments,
         bool_or(is_side) AS has_side
  FROM inc i LEFT JOIN own o ON i.team = o.team GROUP BY i.team),
sides AS (
  SELECT game_id, event_name, team, coalesce(winner = team, false) AS won
  FROM (SELECT *, unnest(CASE WHEN home_team IS NOT DISTINCT FROM away_team THEN [home_team]
                              ELSE [home_team, away_team] END) AS team
        FROM g)),
by_event AS (
  SELECT team, event_name, count(*) AS games, count(*) FILTER (WHERE won) AS wins
  FROM sides GROUP BY team, event_name),
per_tournament AS (
  SELECT team AS team_name, coalesce(avg(games), 0.0) AS games_per_tournament,
         coalesce(avg(CASE WHEN wins > 0 THEN wins END), 0.0) AS wins_per_tournament
  FROM by_event GROUP BY team),
r AS (
  SELECT home_points, away_points, home_team = team AS home, away_team = team AS away,
         winner = team AS won, loser = team AS lost, team
  FROM (SELECT *, unnest(CASE WHEN home_team IS NOT DISTINCT FROM away_team THEN [home_team]
                              ELSE [home_team, away_team] END) AS team
        FROM b)),
m AS (
  SELECT team,
    coalesce(CAST(trunc(avg(CASE WHEN home AND won THEN home_points END)) AS BIGINT), 0) AS hw,
    coalesce(CAST(trunc(avg(CASE WHEN away AND won THEN away_points END)) AS BIGINT), 0) AS aw,
    coalesce(CAST(trunc(avg(CASE WHEN home AND lost THEN home_points END)) AS BIGINT), 0) AS hl,
    coalesce(CAST(trunc(avg(CASE WHEN away AND lost THEN away_points END)) AS BIGINT), 0) AS al
  FROM r GROUP BY team),
points AS (
  SELECT team AS team_name, (hw + aw) / 2 AS points_per_win, (hl + al) / 2 AS points_per_loss
  FROM m),
bt AS (SELECT * FROM b WHERE team_name IS NOT NULL),
l AS (SELECT team_name, max(event_start) AS s FROM bt GROUP BY team_name),
latest AS (SELECT bt.* FROM bt JOIN l ON bt.team_name = l.team_name AND bt.event_start = l.s),
ranking AS (
  SELECT team_name, round(avg(r), 6) AS ranking_mean FROM (
    SELECT team_name, player_id, min(ranking_points) AS r FROM latest
    GROUP BY team_name, player_id)
  GROUP BY team_name),
joined AS (
  SELECT c.*, p.games_per_tournament, p.wins_per_tournament, q.points_per_win,
         q.points_per_loss, k.ranking_mean, c.wins = 0 AND c.losses = 0 AS no_result
  FROM counts c LEFT JOIN per_tournament p ON c.team_name = p.team_name
       LEFT JOIN points q ON c.team_name = q.team_name
       LEFT JOIN ranking k ON c.team_name = k.team_name
  WHERE c.has_side)
SELECT team_name,
       CASE WHEN no_result THEN 0 ELSE wins END AS wins,
       CASE WHEN no_result THEN 0 ELSE losses END AS losses,
       CASE WHEN no_result THEN 0 ELSE season_wins END AS season_wins,
       CASE WHEN no_result THEN 0 ELSE season_losses END AS season_losses,
       CASE WHEN no_result THEN 0 ELSE season_tournaments END AS season_tournaments,
       CASE WHEN no_result THEN 0 ELSE tournaments END AS tournaments,
       CASE WHEN no_result THEN 0.0 ELSE coalesce(CAST(games_per_tournament AS DOUBLE), 0.0) END AS games_per_tournament,
       CASE WHEN no_result THEN 0.0 ELSE coalesce(CAST(wins_per_tournament AS DOUBLE), 0.0) END AS wins_per_tournament,
       CASE WHEN no_result THEN 0.0 ELSE coalesce(CAST(points_per_win AS DOUBLE), 0.0) END AS points_per_win,
       CASE WHEN no_result THEN 0.0 ELSE coalesce(CAST(points_per_loss AS DOUBLE), 0.0) END AS points_per_loss,
       CASE WHEN no_result THEN 0.0 ELSE coalesce(CAST(ranking_mean AS DOUBLE), 0.0) END AS ranking_mean
FROM joined
