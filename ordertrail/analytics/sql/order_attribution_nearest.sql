SELECT order_id, e.seq AS event_seq, event_time, epoch(date_trunc('second', created) - event_time)::BIGINT AS gap_seconds
FROM first_bills o
LEFT JOIN (FROM customer_events WHERE action = 'ORDER') e
  ON e.customer = o.customer AND e.shop_id = o.shop_id
 AND date_trunc('second', created) BETWEEN event_time - INTERVAL 600 SECOND AND event_time + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY abs(gap_seconds), e.seq) = 1
