WITH weeks AS (
    SELECT customer, date_trunc('week', created)::DATE AS week,
           min(date_trunc('week', created)::DATE) OVER (PARTITION BY customer) AS cohort_week
    FROM first_bills
    WHERE customer IS NOT NULL AND created IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(DISTINCT customer) AS customers,
       cohort_size, count(DISTINCT customer) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
