WITH active AS (
  SELECT DISTINCT p.client_id, coalesce(p.region, 'Unknown') AS region,
         date_trunc('month', e.event_ts)::DATE AS month
  FROM app_events e JOIN patients p ON e.payload.client_id = p.client_id
  WHERE NOT p.is_test),
cohort AS (SELECT *, min(month) OVER (PARTITION BY client_id) AS cohort_month FROM active),
size AS (SELECT cohort_month, region, count(DISTINCT client_id) AS cohort_size FROM cohort GROUP BY ALL),
cell AS (
  SELECT *, unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM active)) + 1)) AS months_later
  FROM size)
SELECT c.cohort_month, c.region, c.months_later::INT AS months_later, c.cohort_size,
       count(DISTINCT a.client_id) AS active, count(DISTINCT a.client_id) / c.cohort_size AS retention
FROM cell c LEFT JOIN cohort a
  ON a.cohort_month = c.cohort_month AND a.region = c.region
 AND datediff('month', a.cohort_month, a.month) = c.months_later
GROUP BY c.cohort_month, c.region, c.months_later, c.cohort_size
