SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER ())::INT AS spend_score
FROM (SELECT customer, max(created)::DATE AS last_order, count(*) AS order_count,
             coalesce(sum(amount_paid_by_customer), 0)::DECIMAL(22, 2) AS paid
      FROM first_bills
      WHERE customer IS NOT NULL AND created IS NOT NULL
      GROUP BY customer)
