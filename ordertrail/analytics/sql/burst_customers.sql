SELECT customer, max(burst) AS peak_events, first(event_time ORDER BY burst DESC, event_time) AS peak_time,
       count(*) AS event_count
FROM (SELECT *, count(*) OVER (PARTITION BY customer ORDER BY event_time RANGE INTERVAL 59 SECOND PRECEDING) AS burst
      FROM (SELECT DISTINCT customer, event_time, shop_id, action FROM customer_events))
GROUP BY customer
HAVING max(burst) >= 8
