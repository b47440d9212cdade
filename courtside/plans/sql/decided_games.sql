-- Games whose winner holds a character that is not Unicode white space.
SELECT game_id, max(winner) AS winner, max(loser) AS loser, max(event_start) AS event_start
FROM appearances
WHERE regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
GROUP BY game_id
