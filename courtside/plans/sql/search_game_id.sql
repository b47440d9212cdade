-- Games whose id starts with 'a3' after lower-casing and removing leading white space.
SELECT game_id, max(event_start) AS event_start, max(home_team) AS home_team,
       max(away_team) AS away_team
FROM appearances
WHERE starts_with(lower(regexp_replace(game_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '')), 'a3')
GROUP BY game_id
