WITH people AS (SELECT * FROM patients WHERE is_test = false),
dl AS (
  SELECT DISTINCT l.log_id, p.source_id, l.log_ts, l.name, upper(trim(l.app_os_type)) AS os_type,
         l.app_version, l.app_os_version, NULLIF(l.data.device_name, '') AS device_name, l.data.error AS error
  FROM device_logs l JOIN people p ON p.client_id = l.client_id)
SELECT source_id, COUNT(CASE WHEN name = 'bluetooth_reading_initiated' THEN 1 END) AS reading_initiated, COUNT(CASE WHEN name = 'bluetooth_reading_error' THEN 1 END) AS reading_errors,
  COUNT(CASE WHEN name = 'bluetooth_reading_successful' THEN 1 END) AS reading_successes, COUNT(CASE WHEN name = 'bluetooth_pairing_initiated' THEN 1 END) AS pairing_initiated,
  COUNT(CASE WHEN name = 'bluetooth_pairing_error' THEN 1 END) AS pairing_errors, COUNT(CASE WHEN name = 'client_login_failed' THEN 1 END) AS login_failed, COUNT(CASE WHEN name = 'client_login_successful' THEN 1 END) AS login_ok,
  ROUND(CAST(COUNT(CASE WHEN name = 'bluetooth_reading_error' THEN 1 END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN name = 'bluetooth_reading_initiated' THEN 1 END), 0), 2) AS reading_error_ratio,
  ROUND(CAST(COUNT(CASE WHEN name = 'bluetooth_pairing_error' THEN 1 END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN name = 'bluetooth_pairing_initiated' THEN 1 END), 0), 2) AS pairing_error_ratio,
  ROUND(CAST(COUNT(CASE WHEN name = 'client_login_failed' THEN 1 END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN name = 'client_login_failed' THEN 1 END) + COUNT(CASE WHEN name = 'client_login_successful' THEN 1 END), 0), 2) AS login_fail_ratio,
  COUNT(CASE WHEN name = 'bluetooth_reading_error' THEN 1 END) > 0 AS has_reading_error
FROM dl GROUP BY source_id
