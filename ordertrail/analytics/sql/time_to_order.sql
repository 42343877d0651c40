SELECT shop_id, count(*) AS journeys, quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
FROM (SELECT shop_id, epoch(min(event_time) FILTER (action = 'ORDER') - min(event_time)) AS wait
      FROM customer_events
      WHERE shop_id IS NOT NULL
      GROUP BY customer, shop_id, date)
WHERE wait IS NOT NULL
GROUP BY shop_id
