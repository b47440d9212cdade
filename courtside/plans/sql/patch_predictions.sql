-- Stored records regraded from each game's latest decided result-feed row (start text a
-- full offset timestamp, winner trimmed): only the real winner and a case-insensitive
-- verdict change, and games missing from the store are not added.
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
latest AS (SELECT game_id, winner FROM ranked WHERE rn = 1),
patch AS (
  SELECT s.game_id, l.winner AS new_winner, lower(s.game_winner) = lower(l.winner) AS new_verdict
  FROM predictions s JOIN latest l ON s.game_id = l.game_id)
SELECT s.game_id, s.team_a, s.team_b, s.game_winner, s.probability,
       CASE WHEN patch.new_winner IS NOT NULL THEN patch.new_winner ELSE s.actual_winner END
         AS actual_winner,
       s.game_date, s.tournament_name, s.team_a_players_ranks, s.team_a_ranking_points,
       s.team_b_players_ranks, s.team_b_ranking_points,
       CASE WHEN patch.new_winner IS NOT NULL THEN patch.new_verdict ELSE s.prediction_correct END
         AS prediction_correct
FROM predictions s LEFT JOIN patch ON s.game_id = patch.game_id
