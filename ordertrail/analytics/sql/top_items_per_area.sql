SELECT delivery_pincode,
       (row_number() OVER (PARTITION BY delivery_pincode ORDER BY count(DISTINCT pos_order_id) DESC, item_name))::INT
           AS item_rank,
       item_name, count(DISTINCT pos_order_id) AS order_count
FROM pos_lines
WHERE starts_with(pos_order_id, 'SWYO') AND item_name IS NOT NULL
GROUP BY delivery_pincode, item_name
QUALIFY item_rank <= 5
