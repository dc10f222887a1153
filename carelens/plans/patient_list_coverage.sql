WITH tl AS (SELECT source_id, COUNT(*) AS care_days FROM {adherence_daily} GROUP BY source_id),
dl AS (SELECT source_id, COUNT(*) AS log_entries FROM {device_log_clean} GROUP BY source_id)
SELECT source_id, COALESCE((SELECT MIN(region) FROM patients p WHERE p.source_id = ids.source_id), 'Unknown') AS region,
       CASE WHEN log_entries IS NULL THEN 'timeline only' WHEN care_days IS NULL THEN 'log only' ELSE 'both' END AS found_in,
       care_days, log_entries
FROM (SELECT source_id FROM tl UNION SELECT source_id FROM dl) ids
LEFT JOIN tl USING (source_id) LEFT JOIN dl USING (source_id)
