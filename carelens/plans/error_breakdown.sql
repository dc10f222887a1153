WITH people AS (SELECT * FROM patients WHERE is_test = false),
dl AS (
  SELECT DISTINCT l.log_id, p.source_id, l.log_ts, l.name, upper(trim(l.app_os_type)) AS os_type,
         l.app_version, l.app_os_version, NULLIF(l.data.device_name, '') AS device_name, l.data.error AS error
  FROM device_logs l JOIN people p ON p.client_id = l.client_id)
SELECT os_type, app_version, COUNT(DISTINCT source_id) AS patients,
  COUNT(DISTINCT CASE WHEN name = 'bluetooth_reading_error' THEN source_id END) AS patients_with_error,
  COUNT(CASE WHEN name = 'bluetooth_reading_initiated' THEN 1 END) AS reading_initiated, COUNT(CASE WHEN name = 'bluetooth_reading_error' THEN 1 END) AS reading_errors,
  ROUND(CAST(COUNT(CASE WHEN name = 'bluetooth_reading_error' THEN 1 END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN name = 'bluetooth_reading_initiated' THEN 1 END), 0), 4) AS error_ratio
FROM dl GROUP BY os_type, app_version
