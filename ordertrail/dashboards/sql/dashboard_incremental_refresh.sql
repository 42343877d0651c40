SELECT date, shop_id, action, count(*) AS event_count, count(DISTINCT customer) AS customers
FROM (SELECT DISTINCT date, event_time, customer, shop_id, action FROM timed_events)
GROUP BY date, shop_id, action
