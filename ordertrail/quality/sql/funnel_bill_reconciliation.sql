WITH contacts AS (
    SELECT order_id, replace(customer_contact, '.0', '') AS contact FROM bills WHERE customer_contact IS NOT NULL
), with_event AS (
    SELECT order_id FROM contacts
    WHERE contact IN (SELECT replace(customer_number, '.0', '') FROM funnel_events WHERE action = 'ORDER')
)
SELECT b.order_id, b.shop_id AS billed_shop_id, b.created::DATE AS billed_date, b.amount_paid_by_customer AS billed_value,
       f.shop_id AS funnel_shop_id, f.date AS funnel_date, f.total_order_value AS funnel_value,
       CASE WHEN NOT EXISTS (FROM contacts c WHERE c.order_id = b.order_id) THEN 'no_contact'
            WHEN f.pos_order_id IS NULL AND EXISTS (FROM with_event e WHERE e.order_id = b.order_id) THEN 'event_dropped'
            WHEN f.pos_order_id IS NULL THEN 'no_order_event'
            WHEN billed_shop_id IS DISTINCT FROM funnel_shop_id THEN 'other_shop'
            WHEN billed_date IS DISTINCT FROM funnel_date THEN 'other_date'
            WHEN billed_value IS DISTINCT FROM funnel_value THEN 'other_value'
            ELSE 'equal' END AS outcome
FROM first_bills b LEFT JOIN funnel_by_bill f ON f.pos_order_id = b.order_id
