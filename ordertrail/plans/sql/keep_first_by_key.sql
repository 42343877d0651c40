SELECT * FROM bills QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
