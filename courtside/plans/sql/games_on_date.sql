-- Games whose tournament starts on 2021-06-12 (UTC).
SELECT game_id, max(event_name) AS event_name, max(event_start) AS event_start,
       max(home_team) AS home_team, max(away_team) AS away_team
FROM appearances
WHERE event_start >= TIMESTAMPTZ '2021-06-12 00:00:00+00'
  AND event_start < TIMESTAMPTZ '2021-06-13 00:00:00+00'
GROUP BY game_id
