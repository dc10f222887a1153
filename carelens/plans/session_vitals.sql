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
  WHERE rn = 1)
, sv AS (
  SELECT s.treatment_id, s.source_id, CAST(s.treatment_time AS DATE) AS session_day, r.vital_type, r.vital_id, r.event_ts,
         ROW_NUMBER() OVER (PARTITION BY s.treatment_id, r.vital_type ORDER BY r.event_ts DESC, r.vital_id DESC) AS rn
  FROM ts s JOIN ld r ON r.source_id = s.source_id AND r.care_day = CAST(s.treatment_time AS DATE)
  WHERE s.treatment_time IS NOT NULL AND r.care_day IS NOT NULL)
SELECT sv.treatment_id, sv.source_id, sv.session_day, sv.vital_type, sv.vital_id, sv.event_ts,
       CASE sv.vital_type WHEN 'bloodPressure' THEN cp.sup_blood_pressure WHEN 'pulse' THEN cp.sup_pulse
            WHEN 'bloodGlucose' THEN cp.sup_blood_glucose WHEN 'temperature' THEN cp.sup_temperature
            WHEN 'weight' THEN cp.sup_weight END AS supposed
FROM sv LEFT JOIN cp ON cp.source_id = sv.source_id WHERE sv.rn = 1
