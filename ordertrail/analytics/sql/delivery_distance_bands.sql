SELECT delivery_type,
       CASE WHEN delivery_distance IS NULL OR isnan(delivery_distance) OR delivery_distance < 0 THEN 'unknown'
            WHEN delivery_distance < 1 THEN '0-1' WHEN delivery_distance < 3 THEN '1-3'
            WHEN delivery_distance < 5 THEN '3-5' WHEN delivery_distance < 10 THEN '5-10'
            ELSE '10+' END AS band,
       count(*) AS order_count, count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
       count(*) FILTER (delivery_type <> user_selected_delivery_type) AS switched_orders,
       avg(total_delivery_charge)::DOUBLE AS mean_charge
FROM first_bills
GROUP BY 1, 2
