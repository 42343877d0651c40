WITH till AS (
    SELECT pos_order_id AS order_id, first(total_order_value ORDER BY seq) AS pos_value,
           count(DISTINCT total_order_value) AS totals
    FROM pos_lines
    GROUP BY 1
)
SELECT order_id, amount_paid_by_customer AS bill_value, pos_value,
       CASE WHEN totals IS NULL THEN 'bill_only'
            WHEN seq IS NULL THEN 'pos_only'
            WHEN totals > 1 THEN 'lines_disagree'
            WHEN bill_value IS NULL OR pos_value IS NULL THEN 'value_missing'
            WHEN bill_value <> pos_value THEN 'different'
            ELSE 'equal' END AS outcome
FROM first_bills FULL JOIN till USING (order_id)
WHERE starts_with(order_id, 'SWYO')
