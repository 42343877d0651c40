SELECT * FROM funnel_events WHERE action IN ('PLP', 'PDP', 'VIEW_CART', 'CHECKOUT', 'ORDER')
