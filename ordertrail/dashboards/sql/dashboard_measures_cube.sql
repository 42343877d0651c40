SELECT grouping(store_name, action, date)::INT AS level, store_name, action, date,
       count(*) AS row_count, count(customer_number) AS customer_rows, count(pos_order_id) AS order_rows,
       count(item_name) AS item_rows, count(DISTINCT pos_order_id) AS order_count,
       sum(total_order_value)::DECIMAL(22, 2) AS total_value
FROM funnel_history
GROUP BY CUBE (store_name, action, date)
HAVING count(*) > 0
