SELECT seq AS order_seq, order_id AS pos_order_id, replace(customer_contact, '.0', '') AS customer_number,
       delivery_pincode AS delivery_address, amount_paid_by_customer AS total_order_value, customer_name
FROM bills
