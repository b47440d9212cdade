-- Team form over the 365 days before 2021-09-01 with two older rankings: the mean over every
-- row at the team name's latest start ('row_weighted'), and the mean of the four players most
-- listed at the latest start of games where the name is home or away ('both_sides').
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
         coalesce(regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) AS decided
  FROM (SELECT *, unnest(list_distinct(list_filter([home_team, away_team, winner, loser],
                                                   lambda x: x IS NOT NULL))) AS team
        FROM g)),
counts AS (
  SELECT team,
         count(*) FILTER (WHERE is_winner) AS wins,
         count(*) FILTER (WHERE is_loser) AS losses,
         count(*) FILTER (WHERE is_winner AND coalesce(season = (SELECT max(season) FROM g), false))
           AS season_wins,
         count(*) FILTER (WHERE is_loser AND coalesce(season = (SELECT max(season) FROM g), false))
           AS season_losses,
         count(DISTINCT CASE WHEN is_side THEN event_name END) AS tournaments,
         bool_or((is_winner OR is_loser) AND decided) AS has_result
  FROM inc GROUP BY team),
wt AS (SELECT * FROM w WHERE team_name IS NOT NULL),
l AS (SELECT team_name, max(event_start) AS s FROM wt GROUP BY team_name),
latest AS (SELECT wt.* FROM wt JOIN l ON wt.team_name = l.team_name AND wt.event_start = l.s),
counted AS (
  SELECT team_name, player_id, count(*) AS n, min(ranking_points) AS ranking_points
  FROM latest GROUP BY team_name, player_id),
core AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team_name
                                 ORDER BY n DESC, player_id ASC NULLS FIRST) AS rk
    FROM counted)
  WHERE rk <= 4),
ranking AS (SELECT team_name, round(avg(ranking_points), 6) AS ranking_mean FROM core GROUP BY team_name),
ranking_rw AS (
  SELECT team_name, round(avg(ranking_points), 6) AS ranking_mean FROM latest GROUP BY team_name),
bt AS (
  SELECT unnest(CASE WHEN home_team IS NOT DISTINCT FROM away_team THEN [home_team]
                     ELSE [home_team, away_team] END) AS side_team,
         player_id, ranking_points, event_start
  FROM w),
bl AS (SELECT side_team, max(event_start) AS s FROM bt GROUP BY side_team),
blatest AS (
  SELECT bt.* FROM bt JOIN bl ON bt.side_team = bl.side_team AND bt.event_start = bl.s),
bcounted AS (
  SELECT side_team, player_id, count(*) AS n, min(ranking_points) AS ranking_points
  FROM blatest GROUP BY side_team, player_id),
bcore AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY side_team
                                 ORDER BY n DESC, player_id ASC NULLS FIRST) AS rk
    FROM bcounted)
  WHERE rk <= 4),
ranking_bs AS (
  SELECT side_team AS team_name, round(avg(ranking_points), 6) AS ranking_mean
  FROM bcore GROUP BY side_team)
SELECT 'row_weighted' AS variant, c.team AS team_name, c.wins, c.losses, c.season_wins,
       c.season_losses, c.tournaments, coalesce(r.ranking_mean, 0.0) AS ranking_mean
FROM counts c LEFT JOIN ranking_rw r ON c.team = r.team_name
WHERE c.has_result
UNION ALL
SELECT 'both_sides' AS variant, c.team AS team_name, c.wins, c.losses, c.season_wins,
       c.season_losses, c.tournaments, coalesce(r.ranking_mean, 0.0) AS ranking_mean
FROM counts c LEFT JOIN ranking_bs r ON c.team = r.team_name
WHERE c.has_result
