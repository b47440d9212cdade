-- One row per game with its result, teams, points, division and gender.
SELECT game_id, max(winner) AS winner, max(loser) AS loser, max(home_team) AS home_team,
       max(away_team) AS away_team, max(home_points) AS home_points,
       max(away_points) AS away_points, max(division_name) AS division_name,
       max(division_gender) AS division_gender, max(event_start) AS event_start
FROM appearances
GROUP BY game_id
