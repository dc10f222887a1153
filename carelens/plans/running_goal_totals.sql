WITH r AS (
  SELECT home_team_id AS team_id, match_id, season, match_date, home_team_goal AS goals
  FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
  UNION ALL
  SELECT away_team_id, match_id, season, match_date, away_team_goal
  FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL)
SELECT team_id, match_id, season, match_date, goals,
       SUM(goals) OVER w AS running_goals, AVG(goals) OVER w AS running_avg
FROM r
WINDOW w AS (PARTITION BY team_id, season ORDER BY match_date, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
