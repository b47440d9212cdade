-- Summed ranking of each game side's rows.
SELECT game_id, team_name, round(sum(ranking_points), 6) AS ranking_total
FROM appearances
GROUP BY game_id, team_name
