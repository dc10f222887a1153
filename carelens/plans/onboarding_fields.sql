WITH entries (rank, field, question_id, part) AS (VALUES
  (0, 'age', 'Q-age', 'text'), (1, 'years', 'Q-dialysis-years', 'text'), (2, 'helper', 'V-support', 'option'),
  (3, 'helper', 'Q-caregiver', 'option'), (4, 'goal', 'Q-goal', 'option'), (5, 'goal', 'Q-goal', 'text')),
ev AS (
  SELECT event_id, event_ts, payload.client_id AS client_id, unnest(payload.form.answers) AS a,
         generate_subscripts(payload.form.answers, 1) AS place
  FROM app_events
  WHERE type = 'videoask-responses-sent' AND payload.form.title = 'Onboarding Questions'
    AND payload.client_id IN (SELECT client_id FROM patients WHERE is_test = false)),
found AS (
  SELECT ev.*, e.rank, e.field, e.question_id, trim(CASE e.part WHEN 'text' THEN a.input_text ELSE a.options[1] END) AS value
  FROM ev JOIN entries e ON e.question_id = ev.a.question_id)
SELECT client_id, field, value, question_id, event_ts FROM found WHERE value <> ''
QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id, field ORDER BY event_ts DESC, event_id DESC, rank, place) = 1
