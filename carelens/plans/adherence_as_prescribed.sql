WITH ad AS {adherence_daily},
tz AS {patient_time_zone},
ps AS (
  SELECT s.* EXCLUDE (region, time_zone), CAST(timezone(tz.time_zone, timezone('UTC', s.event_ts)) - INTERVAL 3 HOUR AS DATE) AS since
  FROM {prescription_settings} s JOIN tz ON tz.source_id = s.source_id),
-- Settings that hold by the day come first, the latest of them before all; else the earliest.
ranked AS (
  SELECT ad.source_id, ad.day, ad.region, ps.event_id AS settings_event_id, ps.* EXCLUDE (source_id, event_id), ad.* EXCLUDE (source_id, day, region),
         ROW_NUMBER() OVER (PARTITION BY ad.source_id, ad.day ORDER BY ps.since <= ad.day DESC,
                            CASE WHEN ps.since <= ad.day THEN epoch_us(ps.event_ts) ELSE -epoch_us(ps.event_ts) END DESC, ps.event_id DESC) AS rn
  FROM ad JOIN ps ON ps.source_id = ad.source_id)
SELECT source_id, day, region, settings_event_id,
       CASE bp_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS sup_bp, taken_bp, CAST(GREATEST(CASE bp_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END - taken_bp, 0) AS INTEGER) AS missed_bp,
       CASE pulse_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS sup_pulse, taken_pulse, CAST(GREATEST(CASE pulse_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END - taken_pulse, 0) AS INTEGER) AS missed_pulse,
       CASE glucose_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS sup_glucose, taken_glucose, CAST(GREATEST(CASE glucose_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END - taken_glucose, 0) AS INTEGER) AS missed_glucose,
       CASE temperature_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS sup_temperature, taken_temperature, CAST(GREATEST(CASE temperature_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END - taken_temperature, 0) AS INTEGER) AS missed_temperature,
       CASE weight_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END AS sup_weight, taken_weight, CAST(GREATEST(CASE weight_order WHEN 'Both' THEN 2 WHEN 'First' THEN 1 ELSE 0 END - taken_weight, 0) AS INTEGER) AS missed_weight
FROM ranked WHERE rn = 1
