SELECT max(event_time) AS mark FROM combine_date_time
