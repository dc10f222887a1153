SELECT m.match_id, m.season, m.match_date, h.team_long_name AS home_team,
       a.team_long_name AS away_team, m.home_team_goal, m.away_team_goal,
       CASE WHEN m.home_team_goal IS NULL OR m.away_team_goal IS NULL THEN NULL
            WHEN m.home_team_goal > m.away_team_goal THEN 'Home win'
            WHEN m.home_team_goal < m.away_team_goal THEN 'Away win'
            ELSE 'Tie' END AS outcome
FROM matches m
LEFT JOIN teams h ON h.team_id = m.home_team_id
LEFT JOIN teams a ON a.team_id = m.away_team_id
