-- Identity tokens of every side of a decided game, sorted and distinct: its team, its
-- players, each other team of the game and their players, the division (None when missing),
-- the gender, and was_home when one of its rows is the home side; label 1.0 for the side
-- whose name is exactly the winner's.
WITH gm AS (
  SELECT game_id, max(winner) AS winner, max(division_name) AS division_name,
         max(division_gender) AS division_gender
  FROM appearances
  WHERE game_id IS NOT NULL
  GROUP BY game_id
  HAVING coalesce(regexp_matches(max(winner), '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)),
r AS (
  SELECT DISTINCT a.game_id, a.team_name, a.player_id, a.is_home
  FROM appearances a JOIN gm ON a.game_id = gm.game_id),
sides AS (SELECT DISTINCT game_id, team_name FROM r),
mine AS (
  SELECT s.game_id, s.team_name,
         list(DISTINCT 'team_player_' || r.player_id) FILTER (WHERE r.player_id IS NOT NULL)
           AS players,
         bool_or(r.is_home = 1) AS home
  FROM sides s LEFT JOIN r ON s.game_id = r.game_id AND s.team_name = r.team_name
  GROUP BY s.game_id, s.team_name),
theirs AS (
  SELECT s.game_id, s.team_name,
         list(DISTINCT 'opponent_' || o.team_name) AS opponents,
         list(DISTINCT 'opponent_player_' || o.player_id) FILTER (WHERE o.player_id IS NOT NULL)
           AS players
  FROM sides s JOIN r o ON s.game_id = o.game_id AND o.team_name <> s.team_name
  GROUP BY s.game_id, s.team_name)
SELECT s.game_id, s.team_name,
       CAST(CASE WHEN s.team_name = gm.winner THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       list_sort(list_distinct(list_filter(
         ['team_' || s.team_name]
         || coalesce(m.players, [])
         || coalesce(t.opponents, [])
         || coalesce(t.players, [])
         || ['division_' || coalesce(gm.division_name, 'None'), 'gender_' || gm.division_gender]
         || CASE WHEN coalesce(m.home, false) THEN ['was_home'] ELSE [] END,
         lambda x: x IS NOT NULL))) AS tokens
FROM sides s JOIN gm ON s.game_id = gm.game_id
     LEFT JOIN mine m ON s.game_id = m.game_id AND s.team_name IS NOT DISTINCT FROM m.team_name
     LEFT JOIN theirs t ON s.game_id = t.game_id AND s.team_name = t.team_name
