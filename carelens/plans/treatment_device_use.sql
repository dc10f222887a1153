WITH reading AS (
  SELECT payload.vital.vital_id AS vital_id, payload.source_id AS source_id, event_ts,
         payload.vital.source_metadata AS metadata
  FROM app_events
  WHERE type = 'vital-recorded' AND payload.vital.vital_id IS NOT NULL
    AND payload.source_id IN (SELECT source_id FROM patients WHERE NOT is_test)
  QUALIFY row_number() OVER (PARTITION BY payload.vital.vital_id ORDER BY received_at, event_id) = 1)
SELECT date_trunc('month', event_ts)::DATE AS month, metadata->>'treatmentDevice' AS device,
       metadata->>'patientRegion' AS region, count(*) AS readings, count(DISTINCT source_id) AS patients
FROM reading
WHERE CASE WHEN json_valid(metadata)
           THEN json_exists(metadata, '$.treatmentDevice') AND json_exists(metadata, '$.patientRegion') END
GROUP BY ALL
