-- Stored records after the result feed is read as a stream: the stored picks of games after
-- 2021-09-25 00:00 and before 2021-10-02 00:00 whose latest decided feed row (start text a
-- full offset timestamp, winner trimmed) starts in that range get that winner and a
-- case-insensitive verdict; all other records stay as stored.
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
  FROM parsed WHERE start IS NOT NULL),
latest AS (SELECT game_id, winner, start FROM ranked WHERE rn = 1),
pending AS (
  SELECT game_id, game_winner FROM predictions
  WHERE game_date > TIMESTAMPTZ '2021-09-25 00:00:00+00' AND game_date < TIMESTAMPTZ '2021-10-02 00:00:00+00'),
winners AS (
  SELECT game_id, winner FROM latest
  WHERE start > TIMESTAMPTZ '2021-09-25 00:00:00+00' AND start < TIMESTAMPTZ '2021-10-02 00:00:00+00'
    AND game_id IN (SELECT game_id FROM pending)),
patch AS (
  SELECT p.game_id, w.winner AS new_winner, lower(p.game_winner) = lower(w.winner) AS new_verdict
  FROM pending p JOIN winners w ON p.game_id = w.game_id)
SELECT s.game_id, s.team_a, s.team_b, s.game_winner, s.probability,
       CASE WHEN patch.new_winner IS NOT NULL THEN patch.new_winner ELSE s.actual_winner END
         AS actual_winner,
       s.game_date, s.tournament_name, s.team_a_players_ranks, s.team_a_ranking_points,
       s.team_b_players_ranks, s.team_b_ranking_points,
       CASE WHEN patch.new_winner IS NOT NULL THEN patch.new_verdict ELSE s.prediction_correct END
         AS prediction_correct
FROM predictions s LEFT JOIN patch ON s.game_id = patch.game_id
