SELECT *, replace(customer_contact, '.0', '') AS customer
FROM bills
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
