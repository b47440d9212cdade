-- Tournaments whose name starts with 'tri-' ignoring case and leading white space.
SELECT event_name, event_start, count(DISTINCT game_id) AS games
FROM appearances
WHERE starts_with(lower(regexp_replace(event_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '')), 'tri-')
GROUP BY event_name, event_start
