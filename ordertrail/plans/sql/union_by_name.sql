SELECT 'bills' AS source, seq AS order_seq, order_id AS pos_order_id,
       replace(customer_contact, '.0', '') AS customer_number, delivery_pincode AS delivery_address,
       amount_paid_by_customer AS total_order_value, customer_name, NULL AS item_name
FROM bills
UNION ALL
SELECT 'pos_lines', seq, pos_order_id, replace(customer_contact, '.0', ''), delivery_pincode,
       total_order_value, customer_name, item_name
FROM pos_lines
WHERE starts_with(pos_order_id, 'SWYO')
