-- One ranking per player: that of its latest (start, game id) row, the smallest on ties.
SELECT player_id, ranking_points FROM (
  SELECT player_id, ranking_points,
         row_number() OVER (PARTITION BY player_id
                            ORDER BY event_start DESC NULLS LAST, game_id DESC NULLS LAST,
                                     ranking_points ASC NULLS LAST) AS k
  FROM appearances)
WHERE k = 1
