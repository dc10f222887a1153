WITH people AS (SELECT * FROM patients WHERE is_test = false),
tz AS (
  SELECT p.source_id, p.client_id,
         CASE WHEN p.time_zone IS NOT NULL AND p.time_zone <> '' THEN p.time_zone ELSE v.zone END AS time_zone
  FROM people p
  LEFT JOIN (SELECT payload.source_id AS source_id, payload.vital.time_zone AS zone,
                    ROW_NUMBER() OVER (PARTITION BY payload.source_id ORDER BY event_ts DESC, event_id DESC) AS rn
             FROM app_events WHERE type = 'vital-recorded' AND payload.vital.time_zone IS NOT NULL) v
    ON v.source_id = p.source_id AND v.rn = 1),
vr AS (
  SELECT DISTINCT event_id, received_at, event_ts, payload.source_id AS source_id,
         payload.vital.vital_id AS vital_id, payload.vital.vital_type AS vital_type,
         payload.vital.source.type AS entry_method
  FROM app_events WHERE type = 'vital-recorded' AND payload.vital.vital_id IS NOT NULL),
ldr AS (
  SELECT vr.*, tz.time_zone AS zone,
         ROW_NUMBER() OVER (PARTITION BY vital_id ORDER BY received_at, event_id) AS rn
  FROM vr JOIN tz ON tz.source_id = vr.source_id),
ld AS (
  SELECT vital_id, source_id, vital_type, entry_method, event_ts,
         timezone(zone, timezone('UTC', event_ts)) AS local_ts,
         CAST(timezone(zone, timezone('UTC', event_ts)) - INTERVAL 3 HOUR AS DATE) AS care_day
  FROM ldr WHERE rn = 1)
, r AS (SELECT ld.* FROM ld JOIN people p ON p.source_id = ld.source_id WHERE ld.care_day IS NOT NULL),
f AS (SELECT source_id, MIN(care_day) AS first_day FROM r GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(care_day) FROM r), (SELECT MAX(care_day) FROM r), INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT day, (SELECT COUNT(*) FROM f WHERE f.first_day <= days.day) AS cumulative_users,
             (SELECT COUNT(DISTINCT source_id) FROM r WHERE r.care_day = days.day) AS daily_users FROM days)
SELECT day, cumulative_users, daily_users, cumulative_users - daily_users AS missed_users,
       1 - ROUND(CAST(cumulative_users - daily_users AS DOUBLE) / cumulative_users, 2) AS completion_rate FROM c
