SELECT e.seq, s.* FROM funnel_events e JOIN listed_shops s ON s.shop_id = e.shop_id
