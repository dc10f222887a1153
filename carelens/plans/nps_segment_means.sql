WITH c AS (
  SELECT a.account_type, r.nps_val,
         CAST(year(COALESCE(try_strptime(trim(r.dt), '%Y-%m-%d'),
                            try_strptime(trim(r.dt), '%d/%m/%Y'))) AS INTEGER) AS year,
         CASE WHEN r.nps_val BETWEEN 1 AND 6 THEN 'detractors'
              WHEN r.nps_val BETWEEN 7 AND 8 THEN 'passives'
              WHEN r.nps_val BETWEEN 9 AND 10 THEN 'promoters' END AS category
  FROM nps_responses r JOIN nps_accounts a ON a.account_id = r.account_id)
SELECT year, account_type, COUNT(nps_val) AS responses, AVG(nps_val) AS mean_score,
       100.0 * (COUNT(CASE WHEN category = 'promoters' THEN 1 END)
                - COUNT(CASE WHEN category = 'detractors' THEN 1 END)) / COUNT(category) AS nps
FROM c WHERE year IS NOT NULL AND account_type IS NOT NULL
GROUP BY year, account_type
