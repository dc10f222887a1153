WITH people AS (SELECT * FROM patients WHERE is_test = false),
pe AS (
  SELECT DISTINCT e.event_id, e.type, e.event_ts, e.payload.client_id AS client_id, e.payload.form.title AS title,
         e.payload.message.workflow_id AS workflow_id, e.payload.appointment_at AS appointment_at
  FROM app_events e WHERE e.payload.client_id IN (SELECT client_id FROM people))
SELECT CAST(event_ts AS DATE) AS day, type, COUNT(*) AS events, COUNT(DISTINCT client_id) AS patients
FROM pe WHERE type IN ('program-task-sent', 'program-task-completed', 'program-task-skipped', 'program-task-continued') GROUP BY 1, 2
