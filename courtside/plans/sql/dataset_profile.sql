-- Distinct teams, players, and games that have a home-side row.
SELECT count(DISTINCT team_name) AS teams, count(DISTINCT player_id) AS players,
       count(DISTINCT CASE WHEN is_home = 1 THEN game_id END) AS games
FROM appearances
