WITH checks AS (
    SELECT order_id, 'item_price' AS rule_name, total_item_price_after_discount AS stated,
           total_item_cost_price - total_menu_discount AS expected
    FROM first_bills
    UNION ALL
    SELECT order_id, 'coupon', coupon_value, total_cart_discount FROM first_bills
    UNION ALL
    SELECT order_id, 'amount_paid', amount_paid_by_customer,
           total_item_price_after_discount - total_cart_discount + total_packing_charge
           + total_delivery_charge + total_convinience_charge + total_tax
    FROM first_bills
)
SELECT order_id, rule_name, stated, expected::DECIMAL(22, 2) AS expected,
       (stated - expected)::DECIMAL(22, 2) AS difference
FROM checks
WHERE stated IS NULL OR expected IS NULL OR stated <> expected
