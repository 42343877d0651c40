WITH RECURSIVE numbers AS (
    SELECT DISTINCT order_id, replace(customer_contact, '.0', '') AS customer
    FROM (SELECT order_id, customer_contact FROM bills UNION ALL SELECT pos_order_id, customer_contact FROM pos_lines)
    WHERE customer_contact IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer, b.customer AS other FROM numbers a JOIN numbers b USING (order_id)
), reached AS (
    SELECT DISTINCT customer, customer AS other FROM numbers
    UNION
    SELECT r.customer, l.other FROM reached r JOIN links l ON l.customer = r.other
)
SELECT customer, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer
