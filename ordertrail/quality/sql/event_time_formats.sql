SELECT file_name, form, count(*) AS event_rows, min(mixed_time) AS first_time, max(mixed_time) AS last_time
FROM parsed_events
GROUP BY file_name, form
