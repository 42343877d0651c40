SELECT seq, event_time, customer,
       CASE WHEN event_time IS NULL THEN 'bad_time'
            WHEN NOT EXISTS (FROM listed_shops s WHERE s.shop_id = e.shop_id) THEN 'unmapped_shop'
            WHEN stage = 0 THEN 'other_action'
            WHEN customer IS NULL THEN 'no_customer'
            ELSE 'ok' END AS verdict
FROM parsed_events e
