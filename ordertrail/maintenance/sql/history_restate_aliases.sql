SELECT h.* REPLACE (coalesce(a.store_name, h.store_name) AS store_name)
FROM funnel_history h LEFT JOIN store_aliases a ON a.spelling = h.store_name
