SELECT seq, customer_number, replace(customer_number, '.0', '') AS customer FROM funnel_events
