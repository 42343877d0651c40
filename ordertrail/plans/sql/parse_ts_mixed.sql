SELECT seq, event_ts, mixed_time AS event_time FROM parsed_events
