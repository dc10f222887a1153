WITH people AS (SELECT * FROM patients WHERE is_test = false),
dl AS (
  SELECT DISTINCT l.log_id, p.source_id, l.log_ts, l.name, upper(trim(l.app_os_type)) AS os_type,
         l.app_version, l.app_os_version, NULLIF(l.data.device_name, '') AS device_name, l.data.error AS error
  FROM device_logs l JOIN people p ON p.client_id = l.client_id)
, n AS (
  SELECT source_id, name, LEAD(name, 1) OVER (PARTITION BY source_id ORDER BY log_ts, log_id) AS n1 FROM dl),
c AS (SELECT source_id, n1 AS next_action, COUNT(*) AS next_count FROM n WHERE name = 'bluetooth_reading_error' AND n1 IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_id ORDER BY next_count DESC, next_action) AS rn,
             SUM(next_count) OVER (PARTITION BY source_id) AS errors_followed FROM c)
SELECT source_id, next_action, next_count, CAST(errors_followed AS BIGINT) AS errors_followed FROM r WHERE rn = 1
