WITH sides AS (
  SELECT season, country_id, home_team_id AS team_id, home_team_goal AS own, away_team_goal AS other FROM matches
  UNION ALL SELECT season, country_id, away_team_id, away_team_goal, home_team_goal FROM matches),
table_rows AS (
  SELECT season, country_id, team_id, COUNT(*) AS played, COUNT(*) FILTER (own > other) AS won, COUNT(*) FILTER (own = other) AS drawn,
         COUNT(*) FILTER (own < other) AS lost, CAST(SUM(own) AS BIGINT) AS goals_for, CAST(SUM(other) AS BIGINT) AS goals_against
  FROM sides WHERE own IS NOT NULL AND other IS NOT NULL GROUP BY ALL)
SELECT r.season, r.country_id, r.team_id, t.team_long_name AS team_name, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points,
       RANK() OVER (PARTITION BY season, r.country_id ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS rank
FROM table_rows r LEFT JOIN teams t ON t.team_id = r.team_id
