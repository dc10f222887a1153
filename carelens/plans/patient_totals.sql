WITH active AS (
  SELECT DISTINCT p.source_id, p.region, CAST(date_trunc('month', e.event_ts) AS DATE) AS month,
         CASE e.type WHEN 'vital-recorded' THEN 'vitals' WHEN 'capd-treatment-recorded' THEN 'treatments' ELSE 'settings' END AS source
  FROM app_events e JOIN patients p ON p.source_id = e.payload.source_id AND p.is_test = false
  WHERE e.type IN ('vital-recorded', 'capd-treatment-recorded', 'sharesource-patient-settings-configured'))
SELECT month, region, source, GROUPING(month) = 1 AS all_months, GROUPING(region) = 1 AS all_regions,
       GROUPING(source) = 1 AS all_sources, COUNT(DISTINCT source_id) AS patients
FROM active GROUP BY CUBE (month, region, source)
HAVING COUNT(*) > 0
