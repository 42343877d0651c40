SELECT * FROM timed_events WHERE customer IS NOT NULL
