-- Every event with its time as each kind of load reads it. A text fits a format if it prints back the same.
SELECT * EXCLUDE (cut, plain, iso, month_first),
       replace(customer_number, '.0', '') AS customer,
       coalesce(list_position(['PLP', 'PDP', 'VIEW_CART', 'CHECKOUT', 'ORDER'], action), 0) AS stage,
       CASE WHEN strftime(plain, '%Y-%m-%d %H:%M:%S') = cut AND year(plain) > 0 THEN plain END AS event_time,
       CASE WHEN event_ts IS NULL THEN 'missing'
            WHEN event_time IS NOT NULL AND event_ts = cut THEN 'plain'
            WHEN event_time IS NOT NULL AND regexp_full_match(event_ts[20:], ',[0-9]{3}') THEN 'millis'
            WHEN strftime(iso, '%Y-%m-%dT%H:%M:%S') = event_ts AND year(iso) > 0 THEN 'iso'
            WHEN strftime(month_first, '%m/%d/%Y %H:%M:%S') = event_ts AND year(month_first) > 0 THEN 'month_first'
            ELSE 'unreadable' END AS form,
       CASE WHEN form = 'plain' THEN plain END AS plain_time,
       CASE form WHEN 'plain' THEN plain WHEN 'millis' THEN plain
                 WHEN 'iso' THEN iso WHEN 'month_first' THEN month_first END AS mixed_time
FROM (SELECT *,
             split_part(event_ts, ',', 1) AS cut,
             try_strptime(cut, '%Y-%m-%d %H:%M:%S') AS plain,
             try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S') AS iso,
             try_strptime(event_ts, '%m/%d/%Y %H:%M:%S') AS month_first
      FROM funnel_events)
