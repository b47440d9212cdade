-- The player table with all 27 columns.
SELECT player_id, first_name, last_name, birth_date, player_gender, ranking_points, team_name,
       event_name, season, event_start, event_end, division_name, division_gender,
       division_class, division_level, game_id, game_name, is_home, won_by, home_points,
       away_points, is_forfeit, final_standing, home_team, away_team, winner, loser
FROM appearances
