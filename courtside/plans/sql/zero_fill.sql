-- Every requested pairing with both names' six features over the 365 days before
-- 2021-10-02, each name's season being its own largest; an unknown or null name gets zeros.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-10-02 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-10-02 00:00:00+00'),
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
own AS (SELECT team, max(season) AS team_season FROM inc WHERE is_side GROUP BY team),
counts AS (
  SELECT i.team,
         count(*) FILTER (WHERE is_winner) AS wins,
         count(*) FILTER (WHERE is_loser) AS losses,
         count(*) FILTER (WHERE is_winner AND coalesce(i.season = o.team_season, false))
           AS season_wins,
         count(*) FILTER (WHERE is_loser AND coalesce(i.season = o.team_season, false))
           AS season_losses,
         count(DISTINCT CASE WHEN is_side THEN event_name END) AS tournaments,
         bool_or((is_winner OR is_loser) AND decided) AS has_result
  FROM inc i LEFT JOIN own o ON i.team = o.team GROUP BY i.team),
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
form AS (
  SELECT c.team AS team_name, c.wins, c.losses, c.season_wins, c.season_losses, c.tournaments,
         coalesce(r.ranking_mean, 0.0) AS ranking_mean
  FROM counts c LEFT JOIN ranking r ON c.team = r.team_name
  WHERE c.has_result)
SELECT q.request_id, q.team_a, q.team_b,
       [coalesce(CAST(a.wins AS DOUBLE), 0.0), coalesce(CAST(a.losses AS DOUBLE), 0.0), coalesce(CAST(a.season_wins AS DOUBLE), 0.0), coalesce(CAST(a.season_losses AS DOUBLE), 0.0), coalesce(CAST(a.tournaments AS DOUBLE), 0.0), coalesce(CAST(a.ranking_mean AS DOUBLE), 0.0)] AS team_a_form,
       [coalesce(CAST(b.wins AS DOUBLE), 0.0), coalesce(CAST(b.losses AS DOUBLE), 0.0), coalesce(CAST(b.season_wins AS DOUBLE), 0.0), coalesce(CAST(b.season_losses AS DOUBLE), 0.0), coalesce(CAST(b.tournaments AS DOUBLE), 0.0), coalesce(CAST(b.ranking_mean AS DOUBLE), 0.0)] AS team_b_form
FROM matchup_requests q LEFT JOIN form a ON q.team_a = a.team_name
     LEFT JOIN form b ON q.team_b = b.team_name
