WITH steps AS (
    SELECT customer, date, event_time, action, min(seq) AS first_seq
    FROM customer_events
    WHERE stage > 0
    GROUP BY customer, date, event_time, shop_id, action
    QUALIFY action IS DISTINCT FROM lag(action) OVER (PARTITION BY customer, date ORDER BY event_time, min(seq))
), paths AS (
    SELECT customer, action,
           string_agg(action, '>') OVER (PARTITION BY customer, date ORDER BY event_time, first_seq ROWS 5 PRECEDING)
               AS path
    FROM steps
)
SELECT path, count(*) AS order_steps, count(DISTINCT customer) AS customers
FROM paths
WHERE action = 'ORDER'
GROUP BY path
