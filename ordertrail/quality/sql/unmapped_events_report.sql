WITH sent AS (
    SELECT DISTINCT action, event_ts, customer_number, shop_id, store_name FROM parsed_events WHERE stage > 0
), unmapped AS (
    SELECT 'id' AS match_by, shop_id AS lookup_value, action
    FROM sent ANTI JOIN listed_shops USING (shop_id)
    UNION ALL
    SELECT 'name', coalesce(a.store_name, e.store_name), action
    FROM sent e
    LEFT JOIN store_aliases a ON a.spelling = e.store_name
    ANTI JOIN listed_shops s ON s.store_name = coalesce(a.store_name, e.store_name)
)
SELECT match_by, lookup_value, count(*) AS event_rows, count(*) FILTER (action = 'ORDER') AS order_rows
FROM unmapped
GROUP BY match_by, lookup_value
