-- Null or repeated (game_id, player_id) keys with their row and distinct-row counts.
WITH distinct_rows AS (SELECT *, count(*) AS n FROM appearances GROUP BY ALL)
SELECT game_id, player_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM distinct_rows
GROUP BY game_id, player_id
HAVING sum(n) > 1 OR game_id IS NULL OR player_id IS NULL
