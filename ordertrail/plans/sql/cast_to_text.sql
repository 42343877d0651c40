SELECT seq, COLUMNS(* EXCLUDE (seq, file_name, landed_at, delivery_distance))::VARCHAR,
       CASE WHEN NOT isnan(delivery_distance) THEN regexp_replace((delivery_distance + 0)::VARCHAR, '\.0$', '') END
           AS delivery_distance
FROM bills
