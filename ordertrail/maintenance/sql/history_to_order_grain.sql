SELECT *
FROM (SELECT * EXCLUDE (item_name) REPLACE (
             nullif(customer_number, 'nan') AS customer_number,
             CASE WHEN ends_with(delivery_address, '.0') THEN delivery_address[:-3] ELSE delivery_address END
                 AS delivery_address)
      FROM funnel_history)
QUALIFY id = CASE WHEN pos_order_id IS NOT NULL THEN min(id) OVER (PARTITION BY pos_order_id)
                  ELSE min(id) OVER (PARTITION BY action, date, time, customer_number, store_name, pos_order_id,
                                                  delivery_address, total_order_value, customer_name) END
