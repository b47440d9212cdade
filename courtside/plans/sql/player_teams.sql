-- Teams of each player with the last game seen and the distinct games played.
WITH per_game AS (
  SELECT player_id, team_name, game_id, max(event_start) AS event_start
  FROM appearances GROUP BY player_id, team_name, game_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, team_name
                               ORDER BY event_start DESC, game_id DESC) AS rn,
         count(*) OVER (PARTITION BY player_id, team_name) AS games
  FROM per_game)
SELECT player_id, team_name, game_id AS last_game_id, event_start AS last_start, games
FROM ranked WHERE rn = 1
