WITH people AS (SELECT * FROM patients WHERE is_test = false)
, p AS (
  SELECT people.source_id, COALESCE(region, 'Unknown') AS region,
         EXISTS (SELECT 1 FROM app_events e WHERE e.type = 'vital-recorded' AND e.payload.source_id = people.source_id) AS v,
         EXISTS (SELECT 1 FROM app_events e WHERE e.type = 'capd-treatment-recorded' AND e.payload.source_id = people.source_id) AS t,
         EXISTS (SELECT 1 FROM device_logs l WHERE l.client_id = people.client_id) AS l
  FROM people)
SELECT region, COUNT(*) AS patients, COUNT(CASE WHEN v THEN 1 END) AS with_vitals, COUNT(CASE WHEN t THEN 1 END) AS with_treatments,
       COUNT(CASE WHEN l THEN 1 END) AS with_logs, ROUND(CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM people), 4) AS share
FROM p GROUP BY region
