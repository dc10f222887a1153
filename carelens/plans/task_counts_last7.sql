WITH people AS (SELECT * FROM patients WHERE is_test = false),
pe AS (
  SELECT DISTINCT e.event_id, e.type, e.event_ts, e.payload.client_id AS client_id, e.payload.form.title AS title,
         e.payload.message.workflow_id AS workflow_id, e.payload.appointment_at AS appointment_at
  FROM app_events e WHERE e.payload.client_id IN (SELECT client_id FROM people))
SELECT client_id, COUNT(CASE WHEN type = 'program-task-sent' THEN 1 END) AS sent, COUNT(CASE WHEN type = 'program-task-completed' THEN 1 END) AS completed, COUNT(CASE WHEN type = 'program-task-skipped' THEN 1 END) AS skipped, COUNT(CASE WHEN type = 'program-task-continued' THEN 1 END) AS continued, COUNT(CASE WHEN type = 'program-task-sent' AND CAST(event_ts AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-30' THEN 1 END) AS sent_7d, COUNT(CASE WHEN type = 'program-task-completed' AND CAST(event_ts AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-30' THEN 1 END) AS completed_7d, COUNT(CASE WHEN type = 'program-task-skipped' AND CAST(event_ts AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-30' THEN 1 END) AS skipped_7d, COUNT(CASE WHEN type = 'program-task-continued' AND CAST(event_ts AS DATE) BETWEEN DATE '2024-12-24' AND DATE '2024-12-30' THEN 1 END) AS continued_7d
FROM pe WHERE type LIKE 'program-task-%' AND type IN ('program-task-sent', 'program-task-completed', 'program-task-skipped', 'program-task-continued') GROUP BY client_id
