SELECT *
FROM funnel_events
QUALIFY seq = min(seq) OVER (PARTITION BY action, event_ts, customer_number, shop_id, store_name)
