SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM csv_headers
