-- Points of the row's own side.
SELECT game_id, player_id, is_home,
       CASE WHEN is_home = 1 THEN home_points ELSE away_points END AS points
FROM appearances
