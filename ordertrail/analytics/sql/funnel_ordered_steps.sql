WITH RECURSIVE progress AS (
    SELECT customer, shop_id, date, 0 AS reached, min(event_time) AS since
    FROM customer_events
    WHERE shop_id IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT customer, shop_id, date, e.stage, min(e.event_time)
    FROM progress p JOIN customer_events e USING (customer, shop_id, date)
    WHERE e.stage = p.reached + 1 AND e.event_time >= p.since
    GROUP BY ALL
)
SELECT date, count(*) FILTER (reached = 0) AS journeys,
       count(*) FILTER (reached = 1) AS reached_plp, count(*) FILTER (reached = 2) AS reached_pdp,
       count(*) FILTER (reached = 3) AS reached_cart, count(*) FILTER (reached = 4) AS reached_checkout,
       count(*) FILTER (reached = 5) AS reached_order
FROM progress
GROUP BY date
