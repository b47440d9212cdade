-- +1 when the row's side won the game, else -1.
SELECT game_id, player_id, is_home,
       CASE WHEN (is_home = 1 AND won_by = 'Home') OR (is_home = 0 AND won_by = 'Away')
            THEN 1 ELSE -1 END AS result
FROM appearances
