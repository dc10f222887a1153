WITH person AS (SELECT client_id FROM patients WHERE NOT is_test),
activated AS (
  SELECT DISTINCT payload.client_id AS client_id FROM app_events
  WHERE type = 'videoask-responses-sent' AND payload.form.title = 'Onboarding Questions'
    AND len(list_filter(payload.form.answers, lambda a: len(a.options) > 0)) > 0),
referred AS (
  SELECT DISTINCT payload.client_id AS client_id FROM app_events WHERE type = 'clinician-patient-referred'),
event AS (
  SELECT DISTINCT event_id, type, event_ts, payload.client_id AS client_id FROM app_events
  WHERE payload.client_id IN (FROM person) AND payload.client_id IN (FROM activated)
    AND payload.client_id IN (FROM referred))
SELECT client_id, strftime(event_ts, '%G-W%V') AS week, count(*) AS events,
       count(*) FILTER (type = 'program-task-completed') AS tasks_completed,
       count(*) FILTER (type IN ('iterable-smsSend', 'iterable-emailSend')) AS messages_received
FROM event GROUP BY ALL
