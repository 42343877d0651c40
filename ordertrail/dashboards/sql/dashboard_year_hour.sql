SELECT year(date)::INT AS event_year,
       CASE WHEN strftime(try_strptime(time, '%H:%M:%S'), '%H:%M:%S') = time THEN time[1:2]::INT END AS event_hour,
       count(*) AS row_count, count(pos_order_id) AS order_rows, count(DISTINCT customer_number) AS customers,
       sum(total_order_value)::DECIMAL(22, 2) AS total_value
FROM funnel_history
GROUP BY 1, 2
