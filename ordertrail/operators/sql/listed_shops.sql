SELECT seq AS shop_seq, gfid AS shop_id, store_name
FROM shops
WHERE gfid IS NOT NULL AND store_name IS NOT NULL
