-- Distinct tournaments starting on 2021-06-12 (UTC).
SELECT DISTINCT event_name
FROM appearances
WHERE event_start >= TIMESTAMPTZ '2021-06-12 00:00:00+00'
  AND event_start < TIMESTAMPTZ '2021-06-13 00:00:00+00'
