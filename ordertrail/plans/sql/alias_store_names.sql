SELECT seq, e.store_name AS name_as_sent, coalesce(a.store_name, e.store_name) AS store_name
FROM funnel_events e LEFT JOIN store_aliases a ON a.spelling = e.store_name
