WITH days AS (
    SELECT customer, date, min(date) OVER (PARTITION BY customer) AS first_date
    FROM customer_events
    GROUP BY customer, date
)
SELECT d.date,
       count(DISTINCT customer) FILTER (a.date = d.date) AS active_1d,
       count(DISTINCT customer) FILTER (a.date > d.date - 7) AS active_7d,
       count(DISTINCT customer) AS active_28d,
       count(DISTINCT customer) FILTER (first_date = d.date) AS new_customers
FROM (SELECT DISTINCT date FROM days) d JOIN days a ON a.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
