SELECT p.client_id, p.clinic_id, e.type, COUNT(DISTINCT e.event_id) AS events, MIN(e.event_ts) AS first_ts, MAX(e.event_ts) AS last_ts
FROM app_events e JOIN patients p ON p.client_id = e.payload.client_id AND p.is_test = false
WHERE e.event_ts >= TIMESTAMP '2024-12-23' AND e.event_ts < TIMESTAMP '2024-12-30'
GROUP BY p.client_id, p.clinic_id, e.type
