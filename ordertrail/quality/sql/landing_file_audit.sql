WITH contents AS (
    SELECT file_name, list(line_text ORDER BY seq) AS content FROM csv_lines GROUP BY file_name
), required(kind, names) AS (
    VALUES ('events', ['Action', 'Timestamp', 'Customer Number', 'Shop ID']),
           ('bills', ['Order ID', 'Created', 'Customer Contact', 'Delivery Pincode', 'Amount Paid by Customer',
                      'Customer Name']),
           ('pos', ['Pos_Order_ID', 'Created', 'Item_Name', 'Delivery_Pincode', 'customer_contact',
                    'Total_Order_Value', 'customer_name']),
           ('other', [])
)
SELECT file_name, kind, len(content) - 1 AS records,
       (SELECT count(*) FROM csv_records r WHERE r.file_name = h.file_name AND r.rejected) AS rejected,
       (len(names) - len(list_intersect(names, header)))::INT AS missing_columns,
       nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY header_seq), file_name) AS copy_of
FROM csv_headers h JOIN contents USING (file_name) JOIN required USING (kind)
