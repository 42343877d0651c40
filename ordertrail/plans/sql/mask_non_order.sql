SELECT id, action, date, time, customer_number, store_name,
       CASE WHEN action = 'ORDER'
            THEN COLUMNS(['pos_order_id', 'delivery_address', 'total_order_value', 'item_name', 'customer_name']) END
FROM funnel_history
