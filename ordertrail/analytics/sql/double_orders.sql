SELECT order_id, lag(order_id) OVER in_order AS previous_order_id, customer, amount_paid_by_customer
FROM first_bills
WHERE COLUMNS(['customer', 'shop_id', 'item_names', 'amount_paid_by_customer', 'created']) IS NOT NULL
WINDOW in_order AS (PARTITION BY customer, shop_id, item_names, amount_paid_by_customer ORDER BY created, seq)
QUALIFY created <= lag(created) OVER in_order + INTERVAL 120 SECOND
