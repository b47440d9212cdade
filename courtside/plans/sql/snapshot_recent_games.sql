-- One row per game of the 1000 days before 2021-10-02.
SELECT game_id, max(event_start) AS event_start, max(event_name) AS event_name,
       max(home_team) AS home_team, max(away_team) AS away_team, max(winner) AS winner,
       max(loser) AS loser, max(won_by) AS won_by, max(home_points) AS home_points,
       max(away_points) AS away_points
FROM appearances
WHERE event_start > TIMESTAMPTZ '2019-01-06 00:00:00+00'
  AND event_start < TIMESTAMPTZ '2021-10-02 00:00:00+00'
GROUP BY game_id
