-- The games after 2021-10-02 00:00 and up to 2022-01-02 00:00 whose home-minus-away
-- scoring features are not all zero.
WITH w AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2020-10-02 00:00:00+00'
    AND event_start < TIMESTAMPTZ '2021-10-02 00:00:00+00'),
h AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2021-10-02 00:00:00+00'
    AND event_start <= TIMESTAMPTZ '2022-01-02 00:00:00+00'),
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
         count(DISTINCT CASE WHEN is_side THEN event_name END) AS tournaments
  FROM inc i LEFT JOIN own o ON i.team = o.team GROUP BY i.team),
up AS (SELECT game_id, max(home_team) AS home_team, max(away_team) AS away_team
       FROM h GROUP BY game_id),
sides AS (SELECT game_id, 1 AS is_home, home_team AS team FROM up
          UNION ALL SELECT game_id, 0 AS is_home, away_team AS team FROM up),
roster AS (
  SELECT game_id, is_home, round(avg(r), 6) AS ranking_mean FROM (
    SELECT game_id, is_home, player_id, min(ranking_points) AS r
    FROM h GROUP BY game_id, is_home, player_id)
  GROUP BY game_id, is_home),
ff AS (
  SELECT s.game_id, s.is_home, s.team, coalesce(c.wins, 0) AS wins,
       coalesce(c.losses, 0) AS losses, coalesce(c.season_wins, 0) AS season_wins,
       coalesce(c.season_losses, 0) AS season_losses, coalesce(c.tournaments, 0) AS tournaments,
       coalesce(ro.ranking_mean, 0.0) AS ranking_mean
FROM sides s LEFT JOIN counts c ON s.team = c.team
     LEFT JOIN roster ro ON s.game_id = ro.game_id AND s.is_home = ro.is_home),
vecs AS (
  SELECT game_id, is_home,
         [CAST(wins AS DOUBLE), CAST(losses AS DOUBLE), CAST(season_wins AS DOUBLE),
          CAST(season_losses AS DOUBLE), CAST(tournaments AS DOUBLE), ranking_mean] AS v
  FROM ff),
per_game AS (
  SELECT game_id, coalesce(max(CASE WHEN is_home = 1 THEN v END), [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS home,
         coalesce(max(CASE WHEN is_home = 0 THEN v END), [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS away
  FROM vecs GROUP BY game_id),
diffs AS (
  SELECT game_id, list_transform(range(1, 7), lambda i: home[i] - away[i]) AS diff
  FROM per_game)
SELECT game_id, diff FROM diffs WHERE list_bool_or(list_transform(diff, lambda x: x <> 0))
