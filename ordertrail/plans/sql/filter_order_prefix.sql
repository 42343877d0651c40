SELECT * FROM pos_lines WHERE starts_with(pos_order_id, 'SWYO')
