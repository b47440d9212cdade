-- Look-back start, horizon end, a week back and a label for strict dd-MM-yyyy cut texts.
WITH parsed AS (
  SELECT cut_id,
         CASE WHEN regexp_full_match(cut_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(cut_text, '%d-%m-%Y') AS DATE) END AS day
  FROM cut_dates),
cuts AS (
  SELECT cut_id, day, CAST(strftime(day, '%Y-%m-%d') || ' 00:00:00+00' AS TIMESTAMPTZ) AS cut
  FROM parsed)
SELECT cut_id, cut,
       cut - INTERVAL (365 * 24) HOUR AS lookback_start,
       cut + INTERVAL (92 * 24) HOUR AS horizon_end,
       cut - INTERVAL (7 * 24) HOUR AS week_back,
       strftime(day, '%Y-%m-%d') AS label
FROM cuts
