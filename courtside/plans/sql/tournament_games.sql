-- Games of one tournament starting on 2021-06-12 (UTC).
SELECT game_id, max(event_start) AS event_start, max(home_team) AS home_team,
       max(away_team) AS away_team, max(winner) AS winner
FROM appearances
WHERE event_start >= TIMESTAMPTZ '2021-06-12 00:00:00+00'
  AND event_start < TIMESTAMPTZ '2021-06-13 00:00:00+00'
  AND event_name = 'Tri-Court National Series'
GROUP BY game_id
