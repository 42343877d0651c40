WITH marked AS (
    SELECT *, coalesce(epoch(event_time - lag(event_time) OVER (PARTITION BY customer ORDER BY event_time)) > 1800, true)
              AS starts
    FROM (SELECT DISTINCT customer, event_time, shop_id, action, stage FROM customer_events)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer ORDER BY event_time) AS session_no FROM marked
)
SELECT customer, session_no, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_count,
       count(DISTINCT shop_id) AS shop_count, max(stage) AS deepest_stage
FROM numbered
GROUP BY customer, session_no
