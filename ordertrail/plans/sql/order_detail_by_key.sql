WITH funnel AS (SELECT pos_order_id AS order_id, true AS in_funnel, * FROM funnel_by_order),
     billed AS (SELECT true AS in_bills, * FROM bill_amount),
     items AS (SELECT pos_order_id AS order_id, count(*) AS item_rows FROM order_items GROUP BY 1)
SELECT order_id, coalesce(in_funnel, false) AS in_funnel, coalesce(in_bills, false) AS in_bills,
       date, shop_id, total_order_value, amount_paid_by_customer, delivery_type, coalesce(item_rows, 0) AS item_rows
FROM funnel FULL JOIN billed USING (order_id) FULL JOIN items USING (order_id)
WHERE order_id IS NOT NULL
