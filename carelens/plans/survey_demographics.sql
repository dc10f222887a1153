WITH l AS (
  SELECT 'gender' AS variable, gender AS code FROM survey_responses UNION ALL
  SELECT 'coop_exp', coop_exp FROM survey_responses UNION ALL
  SELECT 'gpa_code', gpa_code FROM survey_responses),
d AS (SELECT variable, CASE WHEN variable = 'gender' AND code = 1 THEN 'Male' WHEN variable = 'gender' AND code = 2 THEN 'Female'
                             WHEN variable = 'gender' AND code = 3 THEN 'Other' WHEN variable = 'coop_exp' AND code = 1 THEN 'Yes'
                             WHEN variable = 'coop_exp' AND code = 2 THEN 'No'
                             WHEN variable = 'gpa_code' AND code BETWEEN 1 AND 12 THEN 'GPA band ' || code
                             ELSE CAST(code AS VARCHAR) END AS label
      FROM l WHERE code IS NOT NULL)
SELECT variable, label, COUNT(*) AS respondents, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY variable) AS share
FROM d GROUP BY variable, label
