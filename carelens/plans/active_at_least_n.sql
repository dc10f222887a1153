WITH people AS (SELECT * FROM patients WHERE is_test = false),
tz AS (
  SELECT p.source_id, p.client_id,
         CASE WHEN p.time_zone IS NOT NULL AND p.time_zone <> '' THEN p.time_zone ELSE v.zone END AS time_zone
  FROM people p
  LEFT JOIN (SELECT payload.source_id AS source_id, payload.vital.time_zone AS zone,
                    ROW_NUMBER() OVER (PARTITION BY payload.source_id ORDER BY event_ts DESC, event_id DESC) AS rn
             FROM app_events WHERE type = 'vital-recorded' AND payload.vital.time_zone IS NOT NULL) v
    ON v.source_id = p.source_id AND v.rn = 1),
vr AS (
  SELECT DISTINCT event_id, received_at, event_ts, payload.source_id AS source_id,
         payload.vital.vital_id AS vital_id, payload.vital.vital_type AS vital_type,
         payload.vital.source.type AS entry_method
  FROM app_events WHERE type = 'vital-recorded' AND payload.vital.vital_id IS NOT NULL),
ldr AS (
  SELECT vr.*, tz.time_zone AS zone,
         ROW_NUMBER() OVER (PARTITION BY vital_id ORDER BY received_at, event_id) AS rn
  FROM vr JOIN tz ON tz.source_id = vr.source_id),
ld AS (
  SELECT vital_id, source_id, vital_type, entry_method, event_ts,
         timezone(zone, timezone('UTC', event_ts)) AS local_ts,
         CAST(timezone(zone, timezone('UTC', event_ts)) - INTERVAL 3 HOUR AS DATE) AS care_day
  FROM ldr WHERE rn = 1),
sev AS (
  SELECT DISTINCT event_id, event_ts, payload.source_id AS source_id, payload.value AS value
  FROM app_events
  WHERE type = 'sharesource-patient-settings-configured' AND payload.source_id IS NOT NULL),
sok AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.storeDataString') END AS store FROM sev
  WHERE value IS NOT NULL AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
ps AS (
  SELECT event_id, source_id, event_ts,
         json_extract_string(value, '$.patientRegion') AS region,
         json_extract_string(value, '$.patientTimeZone') AS time_zone,
         json_extract_string(store, '$.prescription.patientSettings.dayOfTheWeek') AS day_of_week,
         json_extract_string(store, '$.prescription.patientSettings.BPCollectionOrder') AS bp_order,
         json_extract_string(store, '$.prescription.patientSettings.pulse.collectionOrder') AS pulse_order,
         json_extract_string(store, '$.prescription.patientSettings.glucose.collectionOrder') AS glucose_order,
         json_extract_string(store, '$.prescription.patientSettings.temperature.collectionOrder') AS temperature_order,
         json_extract_string(store, '$.prescription.patientSettings.weight.collectionOrder') AS weight_order,
         CAST(json_extract(store, '$.prescription.patientSettings.urineOutput') AS BOOLEAN) AS urine_output
  FROM sok
  WHERE store IS NOT NULL AND (CASE WHEN json_valid(store) THEN json_type(store) END) = 'OBJECT'),
cp AS (
  SELECT source_id, event_ts AS settings_ts,
         CAST(CASE bp_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS INTEGER) AS sup_blood_pressure, CAST(CASE pulse_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS INTEGER) AS sup_pulse,
         CAST(CASE glucose_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS INTEGER) AS sup_blood_glucose, CAST(CASE temperature_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS INTEGER) AS sup_temperature,
         CAST(CASE weight_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS INTEGER) AS sup_weight
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_id ORDER BY event_ts DESC, event_id DESC) AS rn FROM ps)
  WHERE rn = 1),
coh AS (
  SELECT p.source_id, COALESCE(p.region, 'Unknown') AS region, cp.sup_blood_pressure AS sup_bp, cp.sup_pulse AS sup_pulse, cp.sup_blood_glucose AS sup_glucose, cp.sup_temperature AS sup_temperature, cp.sup_weight AS sup_weight
  FROM people p JOIN cp ON cp.source_id = p.source_id
  WHERE p.region IS NULL OR p.region <> 'PRD-3'),
dc AS (
  SELECT source_id, care_day AS day, COUNT(CASE WHEN vital_type = 'bloodPressure' THEN 1 END) AS t_bp, COUNT(CASE WHEN vital_type = 'pulse' THEN 1 END) AS t_pulse, COUNT(CASE WHEN vital_type = 'bloodGlucose' THEN 1 END) AS t_glucose, COUNT(CASE WHEN vital_type = 'temperature' THEN 1 END) AS t_temperature, COUNT(CASE WHEN vital_type = 'weight' THEN 1 END) AS t_weight
  FROM ld WHERE care_day IS NOT NULL AND source_id IN (SELECT source_id FROM coh)
  GROUP BY source_id, care_day),
firsts AS (SELECT source_id, MIN(day) AS first_day FROM dc GROUP BY source_id),
spine AS (
  SELECT coh.*, CAST(unnest(generate_series(f.first_day, (SELECT MAX(day) FROM dc), INTERVAL 1 DAY)) AS DATE) AS day
  FROM coh JOIN firsts f ON f.source_id = coh.source_id),
ad AS (
  SELECT s.source_id, s.day, s.region, s.sup_bp AS sup_bp, CAST(COALESCE(dc.t_bp, 0) AS BIGINT) AS taken_bp, CAST(GREATEST(s.sup_bp - COALESCE(dc.t_bp, 0), 0) AS INTEGER) AS missed_bp, s.sup_pulse AS sup_pulse, CAST(COALESCE(dc.t_pulse, 0) AS BIGINT) AS taken_pulse, CAST(GREATEST(s.sup_pulse - COALESCE(dc.t_pulse, 0), 0) AS INTEGER) AS missed_pulse, s.sup_glucose AS sup_glucose, CAST(COALESCE(dc.t_glucose, 0) AS BIGINT) AS taken_glucose, CAST(GREATEST(s.sup_glucose - COALESCE(dc.t_glucose, 0), 0) AS INTEGER) AS missed_glucose, s.sup_temperature AS sup_temperature, CAST(COALESCE(dc.t_temperature, 0) AS BIGINT) AS taken_temperature, CAST(GREATEST(s.sup_temperature - COALESCE(dc.t_temperature, 0), 0) AS INTEGER) AS missed_temperature, s.sup_weight AS sup_weight, CAST(COALESCE(dc.t_weight, 0) AS BIGINT) AS taken_weight, CAST(GREATEST(s.sup_weight - COALESCE(dc.t_weight, 0), 0) AS INTEGER) AS missed_weight
  FROM spine s LEFT JOIN dc ON dc.source_id = s.source_id AND dc.day = s.day),
st AS (
  SELECT source_id, day, region, dayname(day) AS day_of_week,
         CASE WHEN sup_bp = taken_bp AND sup_pulse = taken_pulse AND sup_glucose = taken_glucose AND sup_temperature = taken_temperature AND sup_weight = taken_weight THEN 'Correctly Recorded All Vitals'
              WHEN taken_bp > sup_bp OR taken_pulse > sup_pulse OR taken_glucose > sup_glucose OR taken_temperature > sup_temperature OR taken_weight > sup_weight THEN 'Incorrectly Taken Vitals, Took more than needed'
              WHEN taken_bp > 0 OR taken_pulse > 0 OR taken_glucose > 0 OR taken_temperature > 0 OR taken_weight > 0 THEN 'Only Recorded Some Vitals'
              WHEN sup_bp > 0 OR sup_pulse > 0 OR sup_glucose > 0 OR sup_temperature > 0 OR sup_weight > 0 THEN 'Did not Record Vital At All'
              ELSE 'Unknown' END AS status
  FROM ad),
ms0 AS (
  SELECT *, status = 'Did not Record Vital At All' AS missed,
         SUM(CASE WHEN status = 'Did not Record Vital At All' THEN 0 ELSE 1 END)
           OVER (PARTITION BY source_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS grp
  FROM st),
ms AS (
  SELECT source_id, day, status,
         LAG(status) OVER (PARTITION BY source_id ORDER BY day) AS prev_status,
         CAST(day - LAG(day) OVER (PARTITION BY source_id ORDER BY day) AS INTEGER) AS date_diff,
         CAST(CASE WHEN missed THEN SUM(CASE WHEN missed THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_id, grp ORDER BY day ROWS UNBOUNDED PRECEDING) ELSE 0 END AS BIGINT)
           AS continuous_inactive_days
  FROM ms0)
SELECT source_id, day, did_not_record_days, CASE WHEN continuous_inactive_days <= 5 AND did_not_record_days <= 5 AND status <> 'Did not Record Vital At All' THEN 'Active' ELSE 'Inactive' END AS active_at_least_2, CASE WHEN continuous_inactive_days <= 4 AND did_not_record_days <= 4 AND status <> 'Did not Record Vital At All' THEN 'Active' ELSE 'Inactive' END AS active_at_least_3, CASE WHEN continuous_inactive_days <= 3 AND did_not_record_days <= 3 AND status <> 'Did not Record Vital At All' THEN 'Active' ELSE 'Inactive' END AS active_at_least_4, CASE WHEN continuous_inactive_days <= 2 AND did_not_record_days <= 2 AND status <> 'Did not Record Vital At All' THEN 'Active' ELSE 'Inactive' END AS active_at_least_5, CASE WHEN continuous_inactive_days <= 1 AND did_not_record_days <= 1 AND status <> 'Did not Record Vital At All' THEN 'Active' ELSE 'Inactive' END AS active_at_least_6, CASE WHEN continuous_inactive_days <= 0 AND did_not_record_days <= 0 AND status <> 'Did not Record Vital At All' THEN 'Active' ELSE 'Inactive' END AS active_at_least_7
FROM (SELECT *, CAST(SUM(CASE WHEN status = 'Did not Record Vital At All' THEN 1 ELSE 0 END)
        OVER (PARTITION BY source_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS did_not_record_days FROM ms)
