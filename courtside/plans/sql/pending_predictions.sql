-- Stored predictions of games after 2021-09-25 00:00 and before 2021-10-02 00:00.
SELECT game_id, team_a, team_b, game_winner, probability, actual_winner, game_date,
       tournament_name, team_a_players_ranks, team_a_ranking_points, team_b_players_ranks,
       team_b_ranking_points, prediction_correct
FROM predictions
WHERE game_date > TIMESTAMPTZ '2021-09-25 00:00:00+00'
  AND game_date < TIMESTAMPTZ '2021-10-02 00:00:00+00'
