SELECT * FROM funnel_history QUALIFY pos_order_id IS NULL OR id = min(id) OVER (PARTITION BY pos_order_id)
