SELECT seq AS order_seq, pos_order_id, replace(customer_contact, '.0', '') AS customer_number,
       delivery_pincode AS delivery_address, total_order_value, item_name, customer_name
FROM pos_lines
WHERE starts_with(pos_order_id, 'SWYO')
