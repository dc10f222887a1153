WITH day AS (SELECT DATE '2024-12-30' AS as_of),
act AS (SELECT client_id, clinic_id, activation_date FROM {referral_funnel} WHERE activation_date IS NOT NULL),
ev AS (SELECT DISTINCT event_id, type, event_ts, payload.client_id AS client_id, payload.form.title AS title, payload.appointment_at AS appointment_at FROM app_events),
tasks AS (SELECT client_id, event_id, CAST(event_ts AS DATE) AS done FROM ev WHERE type = 'program-task-completed'),
lesson AS (
  SELECT client_id, title FROM ev WHERE type IN ('typeform-responses-sent', 'typeform-completed') AND regexp_full_match(title, 'Module (0[1-9]|1[0-7])')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY event_ts DESC, event_id DESC) = 1),
missed AS (  -- fortnights since the activation without a completed task
  SELECT DISTINCT a.client_id FROM act a, day, (VALUES (0), (14), (28)) s(back)
  WHERE as_of - back >= a.activation_date
    AND NOT EXISTS (SELECT 1 FROM tasks k WHERE k.client_id = a.client_id AND k.done BETWEEN as_of - back - 13 AND as_of - back))
SELECT a.client_id, a.clinic_id, a.activation_date, CAST(as_of - a.activation_date AS INTEGER) AS days_in_program,
       COALESCE(p.program_progress, 0) AS program_progress, COALESCE(p.aid_progress, 0) AS aid_progress, l.title AS last_lesson,
       (SELECT COUNT(*) FROM tasks k WHERE k.client_id = a.client_id) AS tasks_completed,
       (SELECT MIN(appointment_at) FROM ev WHERE ev.client_id = a.client_id AND appointment_at >= as_of) AS next_appointment,
       a.client_id NOT IN (SELECT client_id FROM missed) AS engaged, o.age, o.dialysis_years, o.caregiver, o.support
FROM act a CROSS JOIN day LEFT JOIN {program_progress} p ON p.client_id = a.client_id
LEFT JOIN lesson l ON l.client_id = a.client_id LEFT JOIN {onboarding_answers} o ON o.client_id = a.client_id
