SELECT DISTINCT
       e.action, e.mixed_time::DATE AS date, strftime(e.mixed_time, '%H:%M:%S') AS time,
       e.customer AS customer_number, s.store_name,
       CASE WHEN e.action = 'ORDER' THEN l.pos_order_id END AS pos_order_id,
       CASE WHEN e.action = 'ORDER' THEN l.delivery_pincode END AS delivery_address,
       CASE WHEN e.action = 'ORDER' THEN l.total_order_value END AS total_order_value,
       CASE WHEN e.action = 'ORDER' THEN l.item_name END AS item_name,
       l.customer_name
FROM parsed_events e
JOIN listed_shops s ON s.shop_id = e.shop_id
LEFT JOIN pos_lines l ON replace(l.customer_contact, '.0', '') = e.customer AND starts_with(l.pos_order_id, 'SWYO')
WHERE e.stage > 0
