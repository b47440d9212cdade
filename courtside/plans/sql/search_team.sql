-- Games where a team name starts with 'kalverno', and which side matched.
WITH games AS (
  SELECT game_id, max(home_team) AS home_team, max(away_team) AS away_team
  FROM appearances
  WHERE starts_with(lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '')), 'kalverno')
     OR starts_with(lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '')), 'kalverno')
  GROUP BY game_id),
flags AS (
  SELECT *,
    coalesce(starts_with(lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '')), 'kalverno'), false) AS h,
    coalesce(starts_with(lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '')), 'kalverno'), false) AS a
  FROM games)
SELECT game_id, home_team, away_team,
       CASE WHEN h AND a THEN 'both' WHEN h THEN 'home' ELSE 'away' END AS matched_side
FROM flags
