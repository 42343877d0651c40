SELECT id, nullif(action, '') AS action, date,
       nullif(COLUMNS(['time', 'customer_number', 'store_name', 'pos_order_id', 'delivery_address']), ''),
       total_order_value, nullif(COLUMNS(['item_name', 'customer_name']), '')
FROM funnel_history
