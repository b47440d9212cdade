-- Key columns of distinct valid player rows (status ok) and of every invalid row (status bad)
-- with the first failed check.
WITH tagged AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_matches(player_id, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'player_id'
      WHEN NOT coalesce(regexp_matches(game_id, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'game_id'
      WHEN NOT coalesce(regexp_matches(team_name, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'team_name'
      WHEN NOT coalesce(regexp_matches(home_team, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'home_team'
      WHEN NOT coalesce(regexp_matches(away_team, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'away_team'
      WHEN event_start IS NULL THEN 'event_start'
      WHEN is_home IS NULL OR is_home NOT IN (0, 1) THEN 'is_home'
      WHEN won_by IS NULL OR won_by NOT IN ('Home', 'Away', '') THEN 'won_by'
      WHEN home_points < 0 OR home_points > 255 THEN 'home_points'
      WHEN away_points < 0 OR away_points > 255 THEN 'away_points'
    END AS reason
  FROM appearances),
good AS (
  SELECT DISTINCT * EXCLUDE (reason) FROM tagged WHERE reason IS NULL)
SELECT game_id, player_id, team_name, is_home, event_start, 'ok' AS status,
       CAST(NULL AS VARCHAR) AS reason
FROM good
UNION ALL
SELECT game_id, player_id, team_name, is_home, event_start, 'bad' AS status, reason
FROM tagged WHERE reason IS NOT NULL
