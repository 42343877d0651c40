WITH lists AS (
    SELECT order_id,
           list_filter(list_transform(string_split(item_names, ', '), lambda piece: trim(piece, ' ')),
                       lambda piece: piece <> '') AS pieces
    FROM first_bills
)
SELECT order_id, item_name, count(*) AS quantity, min(place)::INT AS first_position
FROM (SELECT order_id, unnest(pieces) AS item_name, generate_subscripts(pieces, 1) AS place FROM lists)
GROUP BY order_id, item_name
