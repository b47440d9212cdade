-- Games after 2021-10-02 and at most 92 days later, one row per game.
SELECT game_id, max(event_start) AS event_start, max(event_name) AS event_name,
       max(home_team) AS home_team, max(away_team) AS away_team,
       max(division_name) AS division_name, max(division_gender) AS division_gender
FROM appearances
WHERE event_start > TIMESTAMPTZ '2021-10-02 00:00:00+00'
  AND event_start <= TIMESTAMPTZ '2022-01-02 00:00:00+00'
GROUP BY game_id
