-- Distinct players per game and side, with the smallest team name and ranking of their rows.
SELECT game_id, is_home, player_id, min(team_name) AS team_name,
       min(ranking_points) AS ranking_points
FROM appearances
GROUP BY game_id, is_home, player_id
