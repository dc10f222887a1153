WITH c AS (
  SELECT r.response_id, a.account_type,
         CAST(year(COALESCE(try_strptime(trim(r.dt), '%Y-%m-%d'),
                            try_strptime(trim(r.dt), '%d/%m/%Y'))) AS INTEGER) AS year,
         CASE WHEN r.nps_val BETWEEN 1 AND 6 THEN 'detractors'
              WHEN r.nps_val BETWEEN 7 AND 8 THEN 'passives'
              WHEN r.nps_val BETWEEN 9 AND 10 THEN 'promoters' END AS category
  FROM nps_responses r JOIN nps_accounts a ON a.account_id = r.account_id),
v AS (SELECT * FROM c WHERE year IS NOT NULL AND account_type IS NOT NULL AND category IS NOT NULL),
cells AS (SELECT DISTINCT year, account_type, cat AS category FROM v,
          (VALUES ('detractors'), ('passives'), ('promoters')) AS k(cat))
SELECT cells.year, cells.account_type, cells.category,
       (SELECT COUNT(*) FROM v WHERE v.year = cells.year AND v.account_type = cells.account_type
                                 AND v.category = cells.category) AS responses
FROM cells
