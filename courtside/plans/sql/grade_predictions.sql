-- Real winner and case-insensitive verdict of the stored picks of games after 2021-09-25
-- 00:00 and before 2021-10-02 00:00 that have a winner.
WITH pending AS (
  SELECT game_id, game_winner FROM predictions
  WHERE game_date > TIMESTAMPTZ '2021-09-25 00:00:00+00' AND game_date < TIMESTAMPTZ '2021-10-02 00:00:00+00'),
decided AS (
  SELECT game_id, max(winner) AS winner, max(event_start) AS event_start
  FROM appearances
  WHERE regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
  GROUP BY game_id),
winners AS (
  SELECT game_id, winner FROM decided
  WHERE event_start > TIMESTAMPTZ '2021-09-25 00:00:00+00' AND event_start < TIMESTAMPTZ '2021-10-02 00:00:00+00'
    AND game_id IN (SELECT game_id FROM pending))
SELECT p.game_id, w.winner AS actual_winner, lower(p.game_winner) = lower(w.winner) AS prediction_correct
FROM pending p JOIN winners w ON p.game_id = w.game_id
