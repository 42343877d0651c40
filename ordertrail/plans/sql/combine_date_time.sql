SELECT id, date, time, CASE WHEN strftime(moment, '%H:%M:%S') = time THEN moment END AS event_time
FROM (SELECT *, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS moment FROM funnel_history)
