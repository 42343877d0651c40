SELECT *, event_time::DATE AS date, landed_at BETWEEN event_time AND event_time + INTERVAL 72 HOUR AS on_time
FROM parsed_events
WHERE event_time IS NOT NULL
