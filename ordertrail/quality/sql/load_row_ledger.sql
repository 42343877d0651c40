WITH located AS (
    SELECT customer, action IS NOT DISTINCT FROM 'ORDER' AS is_order
    FROM timed_events JOIN listed_shops USING (shop_id)
), pairs AS (
    SELECT e.is_order, b.seq AS bill_seq, b.order_id
    FROM located e LEFT JOIN bills b ON replace(b.customer_contact, '.0', '') = e.customer
), steps (step_no, step, rows_after) AS (
    VALUES (1, 'exported', (SELECT count(*) FROM funnel_events)),
           (2, 'bad_time', (SELECT count(*) FROM timed_events)),
           (3, 'unlisted_shop', (SELECT count(*) FROM timed_events SEMI JOIN listed_shops USING (shop_id))),
           (4, 'shop_listed_again', (SELECT count(*) FROM located)),
           (5, 'repeated_per_bill', (SELECT count(*) FROM pairs WHERE NOT is_order)
                                    + (SELECT count(*) FROM located WHERE is_order)),
           (6, 'order_event_replaced', (SELECT count(*) FROM pairs WHERE NOT is_order OR bill_seq IS NULL)),
           (7, 'bill_without_id', (SELECT count(*) FROM pairs WHERE NOT is_order OR order_id IS NULL)),
           (8, 'order_attached', (SELECT count(*) FROM funnel_by_bill))
)
SELECT step_no, step, rows_after - lag(rows_after, 1, 0) OVER (ORDER BY step_no) AS row_change, rows_after
FROM steps
