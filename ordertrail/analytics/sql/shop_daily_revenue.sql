SELECT *, (sum(paid) OVER (PARTITION BY shop_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(22, 2) AS paid_7d
FROM (SELECT shop_id, created::DATE AS date, count(*) AS order_count,
             count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
             coalesce(sum(amount_paid_by_customer), 0)::DECIMAL(22, 2) AS paid,
             coalesce(sum(amount_paid_by_customer) FILTER (order_status = 'Cancelled'), 0)::DECIMAL(22, 2)
                 AS cancelled_paid,
             sum(coalesce(total_menu_discount, 0) + coalesce(total_cart_discount, 0))::DECIMAL(22, 2) AS discounts
      FROM first_bills
      WHERE created IS NOT NULL
      GROUP BY 1, 2)
