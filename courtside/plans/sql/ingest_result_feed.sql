-- Latest decided result per game, start text read as a UTC instant (fraction cut to
-- microseconds), winner trimmed of surrounding white space.
WITH parsed AS (
  SELECT game_id, received_at,
    regexp_replace(winner, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS winner,
    CASE WHEN regexp_full_match(event_start,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})? [+-][0-9]{2}:[0-9]{2}')
    THEN TRY_CAST(
      regexp_extract(event_start, '^([0-9-]+ [0-9:]+)', 1) || '.' ||
      rpad(substr(regexp_extract(event_start, '\.([0-9]+)', 1), 1, 6), 6, '0') ||
      regexp_extract(event_start, ' ([+-][0-9]{2}:[0-9]{2})$', 1) AS TIMESTAMPTZ) END AS start
  FROM result_feed
  WHERE regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY received_at DESC, winner DESC) AS rn
  FROM parsed WHERE start IS NOT NULL)
SELECT game_id, start AS event_start, winner, received_at FROM ranked WHERE rn = 1
