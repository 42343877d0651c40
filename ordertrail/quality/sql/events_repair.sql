WITH loose_ids AS (
    SELECT shop_id, trim(translate(shop_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS loose
    FROM (SELECT shop_id FROM funnel_events UNION SELECT shop_id FROM listed_shops)
), by_id AS (
    SELECT sent.shop_id, min(alike.shop_id) AS found
    FROM loose_ids sent JOIN loose_ids alike USING (loose)
    WHERE alike.shop_id IN (SELECT shop_id FROM listed_shops)
    GROUP BY sent.shop_id HAVING count(*) = 1
), by_name AS (
    SELECT store_name, min(shop_id) AS found FROM listed_shops GROUP BY store_name HAVING count(DISTINCT shop_id) = 1
), judged AS (
    SELECT e.*, coalesce(a.store_name, e.store_name) AS corrected_name,
           EXISTS (FROM listed_shops s WHERE s.shop_id = e.shop_id) AS listed
    FROM parsed_events e LEFT JOIN store_aliases a ON a.spelling = e.store_name
)
SELECT e.seq, e.file_name, e.landed_at, e.action,
       CASE WHEN e.form IN ('iso', 'month_first') THEN e.mixed_time::VARCHAR ELSE e.event_ts END AS event_ts,
       e.customer_number,
       CASE WHEN e.listed THEN e.shop_id ELSE coalesce(i.found, n.found, e.shop_id) END AS shop_id,
       e.store_name,
       CASE WHEN e.event_time IS NOT NULL THEN 'not_needed'
            WHEN e.mixed_time IS NOT NULL THEN 'other_format'
            ELSE 'impossible' END AS time_repair,
       CASE WHEN e.listed THEN 'not_needed'
            WHEN i.found IS NOT NULL THEN 'tidied_id'
            WHEN n.found IS NOT NULL THEN 'store_name'
            ELSE 'impossible' END AS shop_repair,
       'impossible' NOT IN (time_repair, shop_repair) AS replayable,
       e.event_ts AS event_ts_as_sent, e.shop_id AS shop_id_as_sent
FROM judged e
LEFT JOIN by_id i ON i.shop_id = e.shop_id
LEFT JOIN by_name n ON n.store_name = e.corrected_name AND trim(coalesce(e.shop_id, ''), ' ') = ''
WHERE e.event_time IS NULL OR NOT e.listed
