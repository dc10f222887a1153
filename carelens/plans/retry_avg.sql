WITH people AS (SELECT * FROM patients WHERE is_test = false),
dl AS (
  SELECT DISTINCT l.log_id, p.source_id, l.log_ts, l.name, upper(trim(l.app_os_type)) AS os_type,
         l.app_version, l.app_os_version, NULLIF(l.data.device_name, '') AS device_name, l.data.error AS error
  FROM device_logs l JOIN people p ON p.client_id = l.client_id)
, n AS (
  SELECT *, LEAD(name, 1) OVER w AS n1, LEAD(name, 2) OVER w AS n2
  FROM dl WINDOW w AS (PARTITION BY source_id ORDER BY log_ts, log_id)),
d AS (SELECT source_id, CAST(log_ts AS DATE) AS dd, COUNT(*) AS retries FROM n
      WHERE name = 'bluetooth_reading_error' AND n1 = 'bluetooth_reading_initiated' AND n2 IS NOT NULL AND n2 <> 'bluetooth_reading_initiated'
      GROUP BY 1, 2)
SELECT source_id, COUNT(*) AS retry_days, CAST(SUM(retries) AS BIGINT) AS total_retries, CAST(SUM(retries) AS DOUBLE) / COUNT(*) AS avg_daily_retries
FROM d GROUP BY source_id
