WITH people AS (SELECT * FROM patients WHERE is_test = false),
pe AS (
  SELECT DISTINCT e.event_id, e.type, e.event_ts, e.payload.client_id AS client_id, e.payload.form.title AS title,
         e.payload.message.workflow_id AS workflow_id, e.payload.appointment_at AS appointment_at
  FROM app_events e WHERE e.payload.client_id IN (SELECT client_id FROM people)),
da AS (
  SELECT client_id, COUNT(DISTINCT title) AS parts_done, MAX(CAST(event_ts AS DATE)) AS completion_date
  FROM pe WHERE type = 'videoask-responses-sent' AND title IN ('Decision Aid - Part 1', 'Decision Aid - Part 2', 'Decision Aid - Part 3', 'Decision Aid - Part 4', 'Decision Aid - Part 5')
  GROUP BY client_id HAVING COUNT(DISTINCT title) = 5),
act AS (
  SELECT e.payload.client_id AS client_id, MIN(CAST(e.event_ts AS DATE)) AS activation_date FROM app_events e
  WHERE e.type = 'videoask-responses-sent' AND e.payload.form.title = 'Onboarding Questions'
    AND len(list_filter(e.payload.form.answers, lambda a: len(a.options) > 0)) > 0
  GROUP BY 1),
rf AS (
  SELECT r.client_id, p.clinic_id, r.referral_date, act.activation_date, da.completion_date,
         CAST(act.activation_date - r.referral_date AS INTEGER) AS referral_to_activation_days,
         CAST(da.completion_date - act.activation_date AS INTEGER) AS activation_to_completion_days,
         CASE WHEN da.completion_date IS NOT NULL THEN 'Completed' WHEN act.activation_date IS NOT NULL THEN 'Activated' ELSE 'Referred' END AS stage
  FROM (SELECT client_id, MIN(CAST(event_ts AS DATE)) AS referral_date FROM pe WHERE type = 'clinician-patient-referred' GROUP BY 1) r
  JOIN people p ON p.client_id = r.client_id
  LEFT JOIN act ON act.client_id = r.client_id LEFT JOIN da ON da.client_id = r.client_id)
SELECT COUNT(*) AS n, AVG(d) AS mean_days, CAST(MIN(d) AS INTEGER) AS min_days, CAST(MAX(d) AS INTEGER) AS max_days,
       CAST(quantile_disc(d, 0.5) AS INTEGER) AS median_days
FROM (SELECT referral_to_activation_days AS d FROM rf WHERE referral_to_activation_days IS NOT NULL)
