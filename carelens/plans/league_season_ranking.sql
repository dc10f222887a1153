WITH g AS (
  SELECT season, country_id, COUNT(*) AS matches,
         ROUND(CAST(SUM(home_team_goal + away_team_goal) AS DOUBLE) / COUNT(*), 2) AS avg_goals
  FROM matches
  WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
  GROUP BY season, country_id)
SELECT g.season, g.country_id, n.country_name, g.matches, g.avg_goals,
       CAST(RANK() OVER (PARTITION BY g.season ORDER BY g.avg_goals DESC) AS INTEGER) AS rank
FROM g
LEFT JOIN (SELECT country_id, MIN(country_name) AS country_name FROM teams GROUP BY country_id) n
  ON n.country_id = g.country_id
