-- Removing accents and case stands in for the collation, with which it agrees on Latin names.
SELECT min(store_name) AS store_name, count(DISTINCT store_name) AS spellings, count(*) AS row_count,
       count(DISTINCT pos_order_id) AS order_count, sum(total_order_value)::DECIMAL(22, 2) AS total_value
FROM funnel_history
GROUP BY lower(strip_accents(funnel_history.store_name))
