WITH RECURSIVE contents AS (
    SELECT DISTINCT pos_order_id AS basket, item_name AS item
    FROM pos_lines
    WHERE starts_with(pos_order_id, 'SWYO') AND item_name IS NOT NULL
), totals AS (
    SELECT count(DISTINCT basket) AS all_baskets FROM contents
), shares AS (
    SELECT basket, item, count(*) OVER (PARTITION BY item) / (FROM totals) AS share FROM contents
), sets AS (
    SELECT basket, [item] AS items, share FROM shares
    UNION ALL
    SELECT basket, list_append(s.items, c.item), s.share * c.share
    FROM sets s JOIN shares c USING (basket)
    WHERE c.item > s.items[-1] AND len(s.items) < 4
    QUALIFY count(*) OVER (PARTITION BY s.items, c.item) >= greatest(3, (FROM totals) / 2000)
)
SELECT items[1] AS item_1, items[2] AS item_2, items[3] AS item_3, items[4] AS item_4,
       count(*) AS baskets, count(*) / (FROM totals) / min(share) AS lift
FROM sets
WHERE len(items) > 1
GROUP BY items
