-- Stored predictions of games between 2021-09-25 00:00 and 2021-10-02 00:00 (both open) get the
-- real winner and a case-insensitive verdict; all other records stay as stored.
WITH pending AS (
  SELECT game_id, game_winner FROM predictions
  WHERE game_date > TIMESTAMPTZ '2021-09-25 00:00:00+00'
    AND game_date < TIMESTAMPTZ '2021-10-02 00:00:00+00'),
decided AS (
  SELECT game_id, max(winner) AS winner, max(event_start) AS event_start
  FROM appearances
  WHERE regexp_matches(winner, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
  GROUP BY game_id),
patch AS (
  SELECT p.game_id, d.winner AS new_winner, lower(p.game_winner) = lower(d.winner) AS new_verdict
  FROM pending p JOIN decided d USING (game_id)
  WHERE d.event_start > TIMESTAMPTZ '2021-09-25 00:00:00+00'
    AND d.event_start < TIMESTAMPTZ '2021-10-02 00:00:00+00')
SELECT s.game_id, s.team_a, s.team_b, s.game_winner, s.probability,
       CASE WHEN patch.new_winner IS NOT NULL THEN patch.new_winner ELSE s.actual_winner END
         AS actual_winner,
       s.game_date, s.tournament_name, s.team_a_players_ranks, s.team_a_ranking_points,
       s.team_b_players_ranks, s.team_b_ranking_points,
       CASE WHEN patch.new_winner IS NOT NULL THEN patch.new_verdict ELSE s.prediction_correct END
         AS prediction_correct
FROM predictions s LEFT JOIN patch USING (game_id)
