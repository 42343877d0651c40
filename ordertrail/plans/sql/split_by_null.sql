SELECT action, pos_order_id IS NOT NULL AS has_order, count(*) AS row_count FROM funnel_history GROUP BY 1, 2
