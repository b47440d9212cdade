-- Page 3 (from 0) of the upcoming games in start order, 20 per page.
WITH games AS (
  SELECT game_id, max(event_start) AS event_start
  FROM appearances
  WHERE event_start > TIMESTAMPTZ '2021-10-02 00:00:00+00'
    AND event_start <= TIMESTAMPTZ '2022-01-02 00:00:00+00'
  GROUP BY game_id),
numbered AS (
  SELECT row_number() OVER (ORDER BY event_start, game_id) AS pos, game_id, event_start
  FROM games)
SELECT pos, game_id, event_start FROM numbered WHERE pos BETWEEN 61 AND 80
