SELECT count(*) AS total_rows, count(DISTINCT customer_number) AS unique_customers,
       count(DISTINCT store_name) AS unique_stores
FROM funnel_history
