WITH arrivals AS (
    SELECT landed_at::DATE AS run_date, event_time, row(event_time, action, shop_id, customer) AS event,
           min(landed_at::DATE) OVER (PARTITION BY event_time, action, shop_id, customer) AS first_run_date
    FROM timed_events
), marks AS (
    SELECT run_date, (SELECT max(event_time) FROM arrivals a WHERE a.run_date < d.run_date) AS mark
    FROM (SELECT DISTINCT run_date FROM arrivals) d
)
SELECT run_date, mark,
       count(*) FILTER (mark IS NULL OR event_time > mark) AS new_rows,
       count(*) FILTER (event_time = mark) AS tied_rows,
       count(*) FILTER (event_time < mark) AS late_rows,
       count(DISTINCT event) FILTER (event_time <= mark AND run_date = first_run_date) AS lost_events
FROM arrivals JOIN marks USING (run_date)
GROUP BY run_date, mark
