SELECT CAST(event_ts AS DATE) AS day, type, COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT payload.client_id) AS patients
FROM app_events GROUP BY 1, 2
