WITH people AS (SELECT * FROM patients WHERE is_test = false),
pe AS (
  SELECT DISTINCT e.event_id, e.type, e.event_ts, e.payload.client_id AS client_id, e.payload.form.title AS title,
         e.payload.message.workflow_id AS workflow_id, e.payload.appointment_at AS appointment_at
  FROM app_events e WHERE e.payload.client_id IN (SELECT client_id FROM people))
SELECT pe.client_id, ANY_VALUE(p.clinic_id) AS clinic_id, COUNT(*) AS events,
       COUNT(CASE WHEN type = 'appointment-scheduled' THEN 1 END) AS appointments,
       MIN(CASE WHEN type = 'appointment-scheduled' THEN appointment_at END) AS next_appointment
FROM pe JOIN people p ON p.client_id = pe.client_id
WHERE event_ts >= TIMESTAMP '2024-12-23 00:00:00' AND event_ts < TIMESTAMP '2024-12-30 00:00:00'
GROUP BY pe.client_id
