WITH sev AS (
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
SELECT * FROM cp
