WITH on_events AS (
    SELECT join_key, key_value, count(*) AS event_rows
    FROM (SELECT 'shop_id' AS join_key, shop_id AS key_value FROM funnel_events
          UNION ALL SELECT 'store_name', store_name FROM funnel_events
          UNION ALL SELECT 'customer', replace(customer_number, '.0', '') FROM funnel_events)
    GROUP BY ALL
), on_others AS (
    SELECT join_key, key_value, count(*) AS other_rows
    FROM (SELECT 'shop_id' AS join_key, shop_id AS key_value FROM listed_shops
          UNION ALL SELECT 'store_name', store_name FROM listed_shops
          UNION ALL SELECT 'customer', replace(customer_contact, '.0', '') FROM bills)
    GROUP BY ALL
)
SELECT *, event_rows * (other_rows - 1) AS extra_rows
FROM on_events JOIN on_others USING (join_key, key_value)
WHERE other_rows > 1
