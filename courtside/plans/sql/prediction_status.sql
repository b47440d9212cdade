-- Stored picks as of 2021-10-02 00:00: a game not started yet is not played and has no
-- verdict; a started one carries its winner, and no winner is a miss.
WITH f AS (SELECT game_id, max(winner) AS winner FROM appearances GROUP BY game_id)
SELECT p.game_id, p.game_date, p.game_winner,
       CASE WHEN p.game_date >= TIMESTAMPTZ '2021-10-02 00:00:00+00' THEN 'Not played yet'
            ELSE f.winner END AS actual_winner,
       CASE WHEN p.game_date >= TIMESTAMPTZ '2021-10-02 00:00:00+00' THEN NULL
            ELSE coalesce(p.game_winner = f.winner, false) END AS prediction_correct
FROM predictions p LEFT JOIN f ON p.game_id = f.game_id
