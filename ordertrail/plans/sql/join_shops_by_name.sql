SELECT e.seq, s.*
FROM funnel_events e
LEFT JOIN store_aliases a ON a.spelling = e.store_name
JOIN listed_shops s ON s.store_name = coalesce(a.store_name, e.store_name)
