SELECT * EXCLUDE (seq, file_name, landed_at, restaurant_name, shop_id, created, order_status,
                  user_selected_delivery_type, delivery_pincode)
FROM bills
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
