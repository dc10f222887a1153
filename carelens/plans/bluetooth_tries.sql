WITH following AS (
  SELECT source_id, CAST(log_ts AS DATE) AS day, name, LEAD(name) OVER (PARTITION BY source_id ORDER BY log_ts, log_id) AS next
  FROM {device_log_clean}),
days AS (
  SELECT source_id, day, COUNT(*) AS tries FROM following
  WHERE name = 'bluetooth_reading_initiated' AND next NOT IN ('bluetooth_reading_initiated', 'bluetooth_reading_error', 'manual_entry_selected')
  GROUP BY source_id, day)
SELECT source_id, COUNT(*) AS days, CAST(SUM(tries) AS BIGINT) AS tries, ROUND(CAST(SUM(tries) AS DECIMAL(20, 6)) / COUNT(*), 2) AS avg_daily_tries
FROM days GROUP BY source_id
