WITH s AS (SELECT country_id, home_team_goal + away_team_goal AS g FROM matches
           WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL),
     o AS (SELECT CAST(SUM(g) AS DOUBLE) / COUNT(*) AS oa FROM s)
SELECT s.country_id,
       ROUND(CAST(SUM(g) AS DOUBLE) / COUNT(*), 2) AS league_avg,
       ROUND(ANY_VALUE(o.oa), 2) AS overall_avg,
       ROUND(CAST(SUM(g) AS DOUBLE) / COUNT(*) - ANY_VALUE(o.oa), 2) AS diff
FROM s, o
GROUP BY s.country_id
