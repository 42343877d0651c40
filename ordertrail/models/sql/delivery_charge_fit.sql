WITH charged AS (
    SELECT delivery_type, total_delivery_charge::DOUBLE AS charge, delivery_distance AS distance
    FROM first_bills
    WHERE total_delivery_charge > 0 AND delivery_distance BETWEEN 0 AND 50
), fitted AS (
    SELECT *, count(*) OVER per_type >= 3 AND count(DISTINCT distance) OVER per_type > 1 AS has_line,
           CASE WHEN has_line THEN regr_intercept(charge, distance) OVER per_type END AS intercept,
           CASE WHEN has_line THEN regr_slope(charge, distance) OVER per_type END AS slope
    FROM charged
    WINDOW per_type AS (PARTITION BY delivery_type)
)
SELECT delivery_type, count(*) AS order_count, min(intercept) AS base_fee, min(slope) AS per_km,
       sqrt(avg((charge - intercept - slope * distance) ^ 2)) AS rmse
FROM fitted
GROUP BY delivery_type
