-- The first 1000 player rows in game, player, home-first and team order.
SELECT game_id, player_id, is_home, team_name
FROM appearances
ORDER BY game_id NULLS FIRST, player_id NULLS FIRST, is_home DESC NULLS LAST,
         team_name NULLS FIRST
LIMIT 1000
