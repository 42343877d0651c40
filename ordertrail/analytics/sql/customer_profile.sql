WITH browsing AS (
    SELECT customer, min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT date) AS active_days
    FROM customer_events
    GROUP BY customer
), billing AS (
    SELECT customer, count(*) AS order_count, sum(amount_paid_by_customer) AS paid,
           first(customer_name ORDER BY seq DESC) FILTER (customer_name IS NOT NULL) AS customer_name,
           first(shop_id ORDER BY shop_orders DESC, shop_id) FILTER (shop_id IS NOT NULL) AS main_shop
    FROM (SELECT *, count(*) OVER (PARTITION BY customer, shop_id) AS shop_orders FROM first_bills)
    WHERE customer IS NOT NULL
    GROUP BY customer
)
SELECT customer, first_seen, last_seen, coalesce(active_days, 0) AS active_days,
       coalesce(order_count, 0) AS order_count, coalesce(paid, 0)::DECIMAL(22, 2) AS paid, customer_name, main_shop
FROM browsing FULL JOIN billing USING (customer)
