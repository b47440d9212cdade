-- Games that entered the 92-day horizon of 2021-10-02 during the last day.
SELECT game_id, max(event_start) AS event_start, max(home_team) AS home_team,
       max(away_team) AS away_team
FROM appearances
WHERE event_start > TIMESTAMPTZ '2022-01-01 00:00:00+00'
  AND event_start <= TIMESTAMPTZ '2022-01-02 00:00:00+00'
GROUP BY game_id
