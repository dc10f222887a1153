WITH s AS (SELECT season, match_date, home_team_goal + away_team_goal AS g FROM matches
           WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL)
SELECT season, MAX(g) AS max_goals,
       MAX(CASE WHEN month(match_date) = 8 THEN g END) AS max_goals_in_month,
       (SELECT MAX(g) FROM s) AS overall_max
FROM s GROUP BY season
