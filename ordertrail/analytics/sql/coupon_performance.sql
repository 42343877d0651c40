SELECT coupons_applied, count(*) AS order_count,
       coalesce(sum(coupon_value), 0)::DECIMAL(22, 2) AS coupon_total,
       coalesce(sum(amount_paid_by_customer), 0)::DECIMAL(22, 2) AS paid,
       count(customer) FILTER (order_no = 1) AS first_orders,
       count(customer) FILTER (next_created <= created + INTERVAL 720 HOUR) AS reordered
FROM (SELECT *, row_number() OVER in_order AS order_no, lead(created) OVER in_order AS next_created
      FROM first_bills
      WHERE created IS NOT NULL
      WINDOW in_order AS (PARTITION BY customer ORDER BY created, seq))
GROUP BY coupons_applied
