-- Each spelling of a team name, the spelling its team goes by, and its distinct games.
WITH names AS (
  SELECT game_id, team_name AS spelling, false AS plays FROM appearances
  UNION ALL SELECT game_id, home_team, true FROM appearances
  UNION ALL SELECT game_id, away_team, true FROM appearances
  UNION ALL SELECT game_id, winner, false FROM appearances
  UNION ALL SELECT game_id, loser, false FROM appearances),
counted AS (
  SELECT spelling, count(DISTINCT game_id) AS games,
         count(DISTINCT game_id) FILTER (WHERE plays) AS played
  FROM names WHERE trim(spelling) <> '' GROUP BY spelling)
SELECT spelling,
       first_value(spelling) OVER (PARTITION BY rtrim(lower(spelling), ' ')
                                   ORDER BY played DESC, spelling) AS team,
       games
FROM counted
