-- Each game after 2021-10-02 00:00 and up to 2022-01-02 00:00 with both sides' listed names
-- and rankings (one per row, sorted by name then ranking) and the side totals; an empty side
-- gives empty lists and 0, and a missing ranking adds nothing to a total.
WITH h AS (
  SELECT * FROM appearances
  WHERE event_start > TIMESTAMPTZ '2021-10-02 00:00:00+00'
    AND event_start <= TIMESTAMPTZ '2022-01-02 00:00:00+00')
SELECT game_id,
       coalesce(list(concat_ws(' ', first_name, last_name) ORDER BY concat_ws(' ', first_name, last_name), ranking_points ASC NULLS FIRST) FILTER (WHERE is_home = 1),
                []::VARCHAR[]) AS home_players,
       coalesce(list(ranking_points ORDER BY concat_ws(' ', first_name, last_name), ranking_points ASC NULLS FIRST) FILTER (WHERE is_home = 1), []::DOUBLE[]) AS home_ranks,
       coalesce(round(sum(coalesce(ranking_points, 0.0)) FILTER (WHERE is_home = 1), 6), 0.0) AS home_total,
       coalesce(list(concat_ws(' ', first_name, last_name) ORDER BY concat_ws(' ', first_name, last_name), ranking_points ASC NULLS FIRST) FILTER (WHERE is_home = 0),
                []::VARCHAR[]) AS away_players,
       coalesce(list(ranking_points ORDER BY concat_ws(' ', first_name, last_name), ranking_points ASC NULLS FIRST) FILTER (WHERE is_home = 0), []::DOUBLE[]) AS away_ranks,
       coalesce(round(sum(coalesce(ranking_points, 0.0)) FILTER (WHERE is_home = 0), 6), 0.0) AS away_total
FROM h
GROUP BY game_id
