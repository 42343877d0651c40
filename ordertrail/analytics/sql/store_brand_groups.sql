WITH RECURSIVE names AS (
    SELECT DISTINCT shop_id,
           trim(translate(coalesce(a.store_name, n.store_name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz'), ' .') AS name
    FROM (SELECT shop_id, store_name FROM funnel_events UNION SELECT gfid, store_name FROM shops) n
    LEFT JOIN store_aliases a ON a.spelling = n.store_name
    WHERE shop_id IS NOT NULL AND name <> ''
), links AS (
    SELECT DISTINCT a.shop_id, b.shop_id AS other FROM names a JOIN names b USING (name)
), reached AS (
    SELECT DISTINCT shop_id, shop_id AS other FROM names
    UNION
    SELECT r.shop_id, l.other FROM reached r JOIN links l ON l.shop_id = r.other
)
SELECT shop_id, min(other) AS brand_id, count(*) AS brand_size FROM reached GROUP BY shop_id
