SELECT b.order_id AS pos_order_id, e.customer AS customer_number, e.seq, s.shop_seq, b.seq AS order_seq
FROM timed_events e
JOIN listed_shops s ON s.shop_id = e.shop_id
JOIN bills b ON replace(b.customer_contact, '.0', '') = e.customer
WHERE e.action = 'ORDER' AND b.order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.order_id ORDER BY e.seq, s.shop_seq, b.seq) = 1
