WITH billed_names AS (
    SELECT shop_id, restaurant_name FROM first_bills ANTI JOIN listed_shops USING (shop_id)
    WHERE shop_id IS NOT NULL AND restaurant_name IS NOT NULL
    GROUP BY shop_id, restaurant_name
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, restaurant_name) = 1
), completed_shops AS (
    FROM listed_shops
    UNION ALL
    SELECT 0, shop_id, coalesce(store_name, restaurant_name)
    FROM billed_names LEFT JOIN store_aliases ON spelling = restaurant_name
), pairs AS (
    SELECT e.action, e.date, strftime(e.event_time, '%H:%M:%S') AS time, e.customer AS customer_number,
           s.store_name, s.shop_id,
           CASE WHEN e.action = 'ORDER' THEN b.order_id END AS pos_order_id,
           CASE WHEN e.action = 'ORDER' THEN b.delivery_pincode END AS delivery_address,
           CASE WHEN e.action = 'ORDER' THEN b.amount_paid_by_customer END AS total_order_value,
           CASE WHEN e.action = 'ORDER' THEN b.customer_name END AS customer_name,
           [e.seq, s.shop_seq, b.seq] AS place
    FROM timed_events e
    JOIN completed_shops s ON s.shop_id = e.shop_id
    LEFT JOIN bills b ON replace(b.customer_contact, '.0', '') = e.customer
)
SELECT * EXCLUDE (place) FROM pairs WHERE pos_order_id IS NULL
UNION ALL
SELECT * EXCLUDE (place) FROM pairs WHERE pos_order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pos_order_id ORDER BY place) = 1
