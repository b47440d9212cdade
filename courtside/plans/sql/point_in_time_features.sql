-- Per game with a result: both teams' form over the 365 days before its start.
WITH g AS (
  SELECT game_id, max(event_start) AS event_start, max(season) AS season,
         max(event_name) AS event_name, max(home_team) AS home_team, max(away_team) AS away_team,
         max(winner) AS winner, max(loser) AS loser, max(won_by) AS won_by
  FROM appearances GROUP BY game_id),
d AS (SELECT * FROM g WHERE won_by IN ('Home', 'Away')),
sides AS (
  SELECT game_id, event_start, 1 AS is_home, home_team AS team FROM d
  UNION ALL SELECT game_id, event_start, 0, away_team FROM d),
past AS (
  SELECT s.game_id, s.is_home, p.season, p.event_name,
         coalesce(p.winner = s.team, false) AS won, coalesce(p.loser = s.team, false) AS lost,
         coalesce(p.home_team = s.team, false) OR coalesce(p.away_team = s.team, false) AS plays
  FROM sides s JOIN g p
    ON p.event_start < s.event_start AND p.event_start > s.event_start - INTERVAL 365 DAY
   AND s.team IN (p.home_team, p.away_team, p.winner, p.loser)),
latest AS (
  SELECT game_id, is_home, max(season) AS season FROM past WHERE plays GROUP BY game_id, is_home),
counts AS (
  SELECT game_id, is_home, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE lost) AS losses,
         count(*) FILTER (WHERE won AND past.season = latest.season) AS season_wins,
         count(*) FILTER (WHERE lost AND past.season = latest.season) AS season_losses,
         count(DISTINCT event_name) FILTER (WHERE plays) AS tournaments
  FROM past LEFT JOIN latest USING (game_id, is_home) GROUP BY game_id, is_home),
players AS (
  SELECT game_id, is_home, player_id, min(ranking_points) AS ranking
  FROM appearances GROUP BY game_id, is_home, player_id),
means AS (SELECT game_id, is_home, round(avg(ranking), 6) AS ranking FROM players GROUP BY game_id, is_home),
form AS (
  SELECT s.game_id, s.is_home,
         [coalesce(wins, 0)::DOUBLE, coalesce(losses, 0)::DOUBLE, coalesce(season_wins, 0)::DOUBLE,
          coalesce(season_losses, 0)::DOUBLE, coalesce(tournaments, 0)::DOUBLE,
          coalesce(ranking, 0)::DOUBLE] AS features
  FROM sides s
  LEFT JOIN counts c ON c.game_id IS NOT DISTINCT FROM s.game_id AND c.is_home = s.is_home
  LEFT JOIN means m ON m.game_id = s.game_id AND m.is_home = s.is_home)
SELECT d.game_id, d.event_start, h.features AS home_features, a.features AS away_features,
       (d.won_by = 'Home')::INTEGER AS home_won
FROM d
JOIN form h ON h.game_id IS NOT DISTINCT FROM d.game_id AND h.is_home = 1
JOIN form a ON a.game_id IS NOT DISTINCT FROM d.game_id AND a.is_home = 0
