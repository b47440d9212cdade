-- Rows strictly before 2021-09-01.
SELECT game_id, player_id, team_name, event_start
FROM appearances
WHERE event_start < TIMESTAMPTZ '2021-09-01 00:00:00+00'
