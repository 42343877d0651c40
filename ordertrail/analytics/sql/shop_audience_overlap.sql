WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id) AS audience
    FROM (SELECT DISTINCT shop_id, replace(customer_number, '.0', '') AS customer FROM funnel_events)
    WHERE shop_id IS NOT NULL AND customer IS NOT NULL
), pairs AS (
    SELECT a.shop_id, b.shop_id AS other_shop_id, count(*) AS shared_customers,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM audiences a JOIN audiences b USING (customer)
    WHERE a.shop_id <> b.shop_id
    GROUP BY a.shop_id, b.shop_id, a.audience, b.audience
)
SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY jaccard DESC, other_shop_id))::INT AS rival_rank,
       other_shop_id, shared_customers, jaccard
FROM pairs
QUALIFY rival_rank <= 5
