WITH steps AS (
    SELECT customer, event_time, shop_id, action, min(seq) AS seq
    FROM customer_events
    WHERE action IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT action AS from_action, epoch(lead(event_time) OVER in_order - event_time) AS gap,
           CASE WHEN gap <= 1800 THEN lead(action) OVER in_order END AS to_action
    FROM steps
    WINDOW in_order AS (PARTITION BY customer ORDER BY event_time, seq)
)
SELECT from_action, to_action, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share,
       avg(gap) FILTER (gap <= 1800) AS mean_seconds
FROM followed
GROUP BY from_action, to_action
