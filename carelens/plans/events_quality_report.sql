WITH ev AS (SELECT DISTINCT event_id, type, tenant, event_ts, received_at, payload.client_id AS client_id, payload.value AS value,
                         payload.vital.vital_id AS vital_id, payload.vital IS NULL AS no_vital FROM app_events)
SELECT 'redelivered' AS check_name, (SELECT COUNT(*) FROM app_events) - (SELECT COUNT(DISTINCT event_id) FROM app_events) AS rows
UNION ALL SELECT 'vital_resent', (SELECT COUNT(DISTINCT event_id) FROM ev WHERE type = 'vital-recorded') - (SELECT COUNT(DISTINCT vital_id) FROM ev WHERE type = 'vital-recorded')
UNION ALL SELECT 'unknown_patient', (SELECT COUNT(*) FROM ev WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM patients WHERE client_id IS NOT NULL))
UNION ALL SELECT 'bad_json', (SELECT COUNT(*) FROM ev WHERE type IN ('capd-treatment-recorded', 'sharesource-patient-settings-configured')
                                AND NOT COALESCE(json_valid(value), false))
UNION ALL SELECT 'late', (SELECT COUNT(*) FROM ev WHERE received_at > event_ts + INTERVAL 1 DAY)
UNION ALL SELECT 'null_tenant', (SELECT COUNT(*) FROM ev WHERE tenant IS NULL)
UNION ALL SELECT 'missing_payload_part', (SELECT COUNT(*) FROM ev WHERE type = 'vital-recorded' AND no_vital)
