-- Per game side, one-entry maps from each row's full name to its ranking, sorted by name
-- then ranking.
SELECT game_id, is_home,
       list(MAP([concat_ws(' ', first_name, last_name)], [ranking_points])
            ORDER BY concat_ws(' ', first_name, last_name), ranking_points ASC NULLS FIRST)
         AS ranks
FROM appearances
GROUP BY game_id, is_home
