-- Rows of both sides of every team's games, once per team named home or away.
SELECT home_team AS team, game_id, player_id, team_name, is_home
FROM appearances WHERE home_team IS NOT NULL
UNION ALL
SELECT away_team AS team, game_id, player_id, team_name, is_home
FROM appearances WHERE away_team IS NOT NULL AND away_team IS DISTINCT FROM home_team
