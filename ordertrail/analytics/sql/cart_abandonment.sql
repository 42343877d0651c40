WITH carts AS (
    SELECT customer, shop_id, max(event_time) AS cart_time
    FROM customer_events
    WHERE action = 'VIEW_CART' AND shop_id IS NOT NULL
    GROUP BY customer, shop_id, date
), outcomes AS (
    SELECT c.shop_id,
           CASE WHEN bool_or(o.shop_id = c.shop_id AND o.event_time <= cart_time + INTERVAL 1 HOUR) THEN 'ordered'
                WHEN bool_or(o.shop_id = c.shop_id) THEN 'recovered'
                WHEN bool_or(o.shop_id <> c.shop_id) THEN 'elsewhere'
                ELSE 'abandoned' END AS outcome
    FROM carts c
    LEFT JOIN (FROM customer_events WHERE action = 'ORDER') o
      ON o.customer = c.customer AND o.event_time BETWEEN cart_time AND cart_time + INTERVAL 24 HOUR
    GROUP BY c.customer, c.shop_id, cart_time
)
SELECT shop_id, count(*) AS carts,
       count(*) FILTER (outcome = 'ordered') AS ordered, count(*) FILTER (outcome = 'recovered') AS recovered,
       count(*) FILTER (outcome = 'elsewhere') AS elsewhere, count(*) FILTER (outcome = 'abandoned') AS abandoned
FROM outcomes
GROUP BY shop_id
