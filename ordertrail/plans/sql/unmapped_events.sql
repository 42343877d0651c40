SELECT * FROM funnel_events ANTI JOIN listed_shops USING (shop_id)
