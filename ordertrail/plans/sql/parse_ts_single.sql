SELECT seq, event_ts, plain_time AS event_time FROM parsed_events
