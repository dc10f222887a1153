WITH t AS (SELECT MIN(team_id) AS team FROM teams),
l AS (
  SELECT m.match_id, m.season, m.match_date,
         CASE WHEN m.home_team_id = t.team THEN m.away_team_id ELSE m.home_team_id END AS opponent_id,
         CASE WHEN m.home_team_id = t.team THEN m.home_team_goal ELSE m.away_team_goal END AS goals_for,
         CASE WHEN m.home_team_id = t.team THEN m.away_team_goal ELSE m.home_team_goal END AS goals_against
  FROM matches m, t
  WHERE (m.home_team_id = t.team AND m.home_team_goal < m.away_team_goal)
     OR (m.away_team_id = t.team AND m.away_team_goal < m.home_team_goal))
SELECT match_id, season, match_date, opponent_id, goals_for, goals_against,
       goals_against - goals_for AS margin,
       CAST(RANK() OVER (ORDER BY goals_against - goals_for DESC) AS INTEGER) AS rank
FROM l
