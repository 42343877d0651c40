WITH stages AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS stage, unnest(['PLP', 'PDP', 'VIEW_CART', 'CHECKOUT', 'ORDER']) AS action
), names AS (
    SELECT shop_id, arg_min(store_name, shop_seq) AS store_name FROM listed_shops GROUP BY shop_id
), counts AS (
    SELECT e.shop_id, s.stage, s.action, n.store_name, count(DISTINCT customer) FILTER (e.stage = s.stage) AS customers
    FROM parsed_events e JOIN names n USING (shop_id), stages s
    WHERE e.stage > 0 AND customer IS NOT NULL
    GROUP BY ALL
)
SELECT *, customers / nullif(lag(customers) OVER in_order, 0) AS step_rate,
       customers / nullif(first_value(customers) OVER in_order, 0) AS overall_rate
FROM counts
WINDOW in_order AS (PARTITION BY shop_id ORDER BY stage)
