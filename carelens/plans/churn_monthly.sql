WITH tev AS (
  SELECT DISTINCT event_id, event_ts, payload.source_id AS source_id, payload.value AS value
  FROM app_events WHERE type = 'capd-treatment-recorded'),
tok AS (SELECT * FROM tev WHERE value IS NOT NULL AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
tro AS (
  SELECT json_extract_string(value, '$.treatmentId') AS treatment_id, source_id,
         try_strptime(json_extract_string(value, '$.treatmentTime'), '%Y-%m-%dT%H:%M:%S') AS treatment_time,
         json_extract_string(value, '$.patientRegion') AS region,
         json_extract_string(value, '$.patientTimeZone') AS time_zone,
         json_extract_string(value, '$.deviceSoftwareVersion') AS software_version,
         event_ts, event_id
  FROM tok),
ts AS (
  SELECT treatment_id, source_id, treatment_time, region, time_zone, software_version, event_ts
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY treatment_id ORDER BY event_ts DESC, event_id DESC) AS rn
        FROM tro WHERE treatment_id IS NOT NULL AND treatment_id <> '')
  WHERE rn = 1),
people AS (SELECT * FROM patients WHERE is_test = false),
tr AS (
  SELECT ts.source_id, ts.treatment_time, ts.region FROM ts
  WHERE ts.treatment_time IS NOT NULL AND ts.source_id IN (SELECT source_id FROM people))
, ch AS (
  SELECT t1.* FROM tr t1 WHERE NOT EXISTS (
    SELECT 1 FROM tr t2 WHERE t2.source_id = t1.source_id AND t2.treatment_time > t1.treatment_time
      AND t2.treatment_time <= CAST(CAST(t1.treatment_time AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)))
SELECT strftime(treatment_time, '%Y-%m') AS month, region, COUNT(DISTINCT source_id) AS churned
FROM ch WHERE strftime(treatment_time, '%Y-%m') <> '2025-01'
GROUP BY strftime(treatment_time, '%Y-%m'), region
HAVING DATE '2025-01-31' - MAX(CAST(treatment_time AS DATE)) >= 30
