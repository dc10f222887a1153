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
, f AS (
  SELECT t1.source_id, t1.region,
         NOT EXISTS (SELECT 1 FROM tr t2 WHERE t2.source_id = t1.source_id AND t2.treatment_time > t1.treatment_time AND t2.treatment_time <= CAST(CAST(t1.treatment_time AS DATE) + INTERVAL 30 DAY AS TIMESTAMP)) AS none30,
         EXISTS (SELECT 1 FROM tr t3 WHERE t3.source_id = t1.source_id AND t3.treatment_time > CAST(CAST(t1.treatment_time AS DATE) + INTERVAL 30 DAY AS TIMESTAMP)) AS after30,
         EXISTS (SELECT 1 FROM tr t4 WHERE t4.source_id = t1.source_id AND t4.treatment_time > CAST(CAST(t1.treatment_time AS DATE) + INTERVAL 30 DAY AS TIMESTAMP) AND t4.treatment_time <= CAST(CAST(t1.treatment_time AS DATE) + INTERVAL 60 DAY AS TIMESTAMP)) AS in3060
  FROM tr t1
  WHERE strftime(t1.treatment_time, '%Y-%m') <> '2025-01' AND DATE '2025-01-31' - CAST(t1.treatment_time AS DATE) >= 30)
SELECT DISTINCT source_id,
       CASE region WHEN 'PRD-4' THEN 'US Canada' WHEN 'PRD-8' THEN 'Latin America' END AS region_name,
       CASE WHEN region IN ('PRD-4', 'PRD-8') AND none30 AND after30 AND in3060 THEN 'reactivated then churned'
            WHEN region IN ('PRD-4', 'PRD-8') AND NOT in3060 THEN 'reactivated'
            ELSE 'churned' END AS status
FROM f
