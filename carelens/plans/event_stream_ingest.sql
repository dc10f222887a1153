SELECT DISTINCT event_id, tenant, type, event_ts, received_at, CAST(event_ts AS DATE) AS event_date FROM app_events
