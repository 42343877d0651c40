SELECT seq AS first_seq, event_time, customer, shop_id, action,
       CASE WHEN landed_at < '2026-03-02' THEN 1 ELSE 2 END AS run_no
FROM timed_events
QUALIFY row_number() OVER (PARTITION BY event_time, customer, shop_id, action ORDER BY run_no, seq) = 1
