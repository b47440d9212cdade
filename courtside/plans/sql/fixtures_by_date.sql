-- Upcoming games of the 92 days after 2021-10-02, numbered in start order.
WITH games AS (
  SELECT game_id, max(event_start) AS event_start
  FROM appearances
  WHERE event_start > TIMESTAMPTZ '2021-10-02 00:00:00+00'
    AND event_start <= TIMESTAMPTZ '2022-01-02 00:00:00+00'
  GROUP BY game_id)
SELECT row_number() OVER (ORDER BY event_start, game_id) AS pos, game_id, event_start
FROM games
