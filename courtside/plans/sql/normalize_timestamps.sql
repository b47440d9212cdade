-- Every result-feed row with its start text read as a UTC instant (fraction cut to
-- microseconds); text that is not a full offset timestamp gives null.
SELECT game_id, event_start,
  CASE WHEN regexp_full_match(event_start,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})? [+-][0-9]{2}:[0-9]{2}')
  THEN TRY_CAST(
    regexp_extract(event_start, '^([0-9-]+ [0-9:]+)', 1) || '.' ||
    rpad(substr(regexp_extract(event_start, '\.([0-9]+)', 1), 1, 6), 6, '0') ||
    regexp_extract(event_start, ' ([+-][0-9]{2}:[0-9]{2})$', 1) AS TIMESTAMPTZ) END AS event_start_utc
FROM result_feed
