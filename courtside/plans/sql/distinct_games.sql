-- One row per game with its game-level columns.
SELECT game_id, max(event_start) AS event_start, max(event_name) AS event_name,
       max(season) AS season, max(home_team) AS home_team, max(away_team) AS away_team,
       max(winner) AS winner, max(loser) AS loser, max(won_by) AS won_by,
       max(home_points) AS home_points, max(away_points) AS away_points,
       max(division_name) AS division_name, max(division_gender) AS division_gender
FROM appearances
GROUP BY game_id
