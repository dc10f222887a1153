WITH people AS (SELECT * FROM patients WHERE is_test = false)
, ev AS (
  SELECT e.event_id, e.event_ts, e.payload.client_id AS client_id, e.payload.form.answers AS answers,
         ROW_NUMBER() OVER (PARTITION BY e.payload.client_id ORDER BY e.event_ts DESC, e.event_id DESC) AS rn
  FROM app_events e WHERE e.type = 'videoask-responses-sent' AND e.payload.form.title = 'Onboarding Questions'
    AND e.payload.client_id IN (SELECT client_id FROM people)),
v AS (SELECT client_id, trim((SELECT CASE WHEN len(a.options) > 0 THEN a.options[1] ELSE a.input_text END FROM (SELECT unnest(list_filter(answers, lambda x: x.question_id = 'Q-age')[1:1]) AS a))) AS age, trim((SELECT CASE WHEN len(a.options) > 0 THEN a.options[1] ELSE a.input_text END FROM (SELECT unnest(list_filter(answers, lambda x: x.question_id = 'Q-dialysis-years')[1:1]) AS a))) AS dy,
             lower(trim((SELECT CASE WHEN len(a.options) > 0 THEN a.options[1] ELSE a.input_text END FROM (SELECT unnest(list_filter(answers, lambda x: x.question_id = 'Q-caregiver')[1:1]) AS a)))) AS cg, lower(trim((SELECT CASE WHEN len(a.options) > 0 THEN a.options[1] ELSE a.input_text END FROM (SELECT unnest(list_filter(answers, lambda x: x.question_id = 'V-support')[1:1]) AS a)))) AS sp FROM ev WHERE rn = 1)
SELECT client_id, CASE WHEN regexp_full_match(age, '[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age,
       CASE WHEN regexp_full_match(dy, '[0-9]+') THEN TRY_CAST(dy AS INTEGER) END AS dialysis_years,
       NULLIF(cg, '') AS caregiver, NULLIF(sp, '') AS support FROM v
