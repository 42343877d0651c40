SELECT seq, action, date, strftime(event_time, '%H:%M:%S') AS time, customer AS customer_number, store_name, shop_id
FROM timed_events
