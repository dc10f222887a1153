SELECT r.response_id, r.account_id, a.account_type,
       CAST(year(COALESCE(try_strptime(trim(r.dt), '%Y-%m-%d'),
                          try_strptime(trim(r.dt), '%d/%m/%Y'))) AS INTEGER) AS year,
       r.nps_val,
       CASE WHEN r.nps_val BETWEEN 1 AND 6 THEN 'detractors'
            WHEN r.nps_val BETWEEN 7 AND 8 THEN 'passives'
            WHEN r.nps_val BETWEEN 9 AND 10 THEN 'promoters' END AS category
FROM nps_responses r JOIN nps_accounts a ON a.account_id = r.account_id
