WITH people AS (SELECT * FROM patients WHERE is_test = false),
tz AS (
  SELECT p.source_id, p.client_id,
         CASE WHEN p.time_zone IS NOT NULL AND p.time_zone <> '' THEN p.time_zone ELSE v.zone END AS time_zone
  FROM people p
  LEFT JOIN (SELECT payload.source_id AS source_id, payload.vital.time_zone AS zone,
                    ROW_NUMBER() OVER (PARTITION BY payload.source_id ORDER BY event_ts DESC, event_id DESC) AS rn
             FROM app_events WHERE type = 'vital-recorded' AND payload.vital.time_zone IS NOT NULL) v
    ON v.source_id = p.source_id AND v.rn = 1)
SELECT * FROM tz
