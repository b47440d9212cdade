-- One row per game and decided winner (compared exactly) with the start of its rows.
SELECT game_id, winner, min(event_start) AS event_start
FROM appearances
WHERE regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
GROUP BY game_id, winner
