WITH marked AS (
    SELECT *, restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER (PARTITION BY shop_id ORDER BY created, seq)
              AS renamed
    FROM first_bills
    WHERE shop_id IS NOT NULL AND restaurant_name IS NOT NULL AND created IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY shop_id ORDER BY created, seq) AS version_no FROM marked
)
SELECT shop_id, version_no, restaurant_name, min(created) AS valid_from,
       lead(min(created)) OVER (PARTITION BY shop_id ORDER BY version_no) AS valid_to, count(*) AS order_count
FROM numbered
GROUP BY shop_id, version_no, restaurant_name
