SELECT landed_at::DATE AS run_date,
       count(DISTINCT event_file) AS event_files, count(DISTINCT pos_file) AS pos_files,
       count(DISTINCT bill_file) AS bill_files,
       count(event_file) AS event_rows, count(pos_file) AS pos_rows, count(bill_file) AS bill_rows,
       count(*) FILTER (NOT timed) AS bad_time_rows, count(*) FILTER (timed AND NOT listed) AS unmapped_rows
FROM (SELECT landed_at, file_name AS event_file, event_time IS NOT NULL AS timed,
             EXISTS (FROM listed_shops s WHERE s.shop_id = e.shop_id) AS listed
      FROM parsed_events e
      UNION ALL BY NAME SELECT landed_at, file_name AS pos_file FROM pos_lines
      UNION ALL BY NAME SELECT landed_at, file_name AS bill_file FROM bills)
GROUP BY 1
