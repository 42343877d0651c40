SELECT seq, event_ts, regexp_extract(event_ts, '^[^,]*') AS time_text FROM funnel_events
