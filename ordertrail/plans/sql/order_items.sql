SELECT DISTINCT pos_order_id, item_name, moment::DATE AS date, strftime(moment, '%H:%M:%S') AS time,
       delivery_pincode AS delivery_address
FROM (SELECT *,
             try_strptime(created, '%Y-%m-%dT%H:%M:%S') AS parsed,
             CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = created THEN parsed END AS moment
      FROM pos_lines)
WHERE starts_with(pos_order_id, 'SWYO')
