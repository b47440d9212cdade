-- Stored predictions with each game's record from its latest scoring run replacing the old one.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY scored_at DESC) AS rn
    FROM prediction_batches) WHERE rn = 1)
SELECT game_id, team_a, team_b, game_winner, probability, actual_winner, game_date, tournament_name, team_a_players_ranks, team_a_ranking_points, team_b_players_ranks, team_b_ranking_points, prediction_correct FROM predictions
WHERE game_id NOT IN (SELECT game_id FROM latest)
UNION ALL
SELECT game_id, team_a, team_b, game_winner, probability, actual_winner, game_date, tournament_name, team_a_players_ranks, team_a_ranking_points, team_b_players_ranks, team_b_ranking_points, prediction_correct FROM latest
