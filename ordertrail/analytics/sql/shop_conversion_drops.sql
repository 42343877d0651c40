WITH days AS (
    SELECT shop_id, date, count(*) AS checkouts, count(*) FILTER (ordered) AS converted
    FROM (SELECT shop_id, date, bool_or(action = 'ORDER') AS ordered
          FROM customer_events
          WHERE shop_id IS NOT NULL
          GROUP BY customer, shop_id, date
          HAVING bool_or(action = 'CHECKOUT'))
    GROUP BY shop_id, date
), based AS (
    SELECT d.*, coalesce(sum(b.checkouts), 0)::BIGINT AS base_checkouts,
           coalesce(sum(b.converted), 0)::BIGINT AS base_converted
    FROM days d LEFT JOIN days b ON b.shop_id = d.shop_id AND b.date BETWEEN d.date - 14 AND d.date - 1
    GROUP BY ALL
)
SELECT *, checkouts >= 5 AND base_checkouts >= 20 AND 2 * converted * base_checkouts < base_converted * checkouts
          AS dropped
FROM based
