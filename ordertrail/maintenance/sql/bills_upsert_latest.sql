SELECT order_id, seq, shop_id, created, order_status, amount_paid_by_customer,
       min(landed_at) OVER (PARTITION BY order_id) AS first_landed_at, landed_at AS last_landed_at
FROM bills
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, seq DESC) = 1
