SELECT seq, file_name, landed_at, kind, header,
       len(fields) > len(header)
           OR regexp_full_match(line_text, '(("([^"]|"")*")?([^,"][^,]*)?,)*"([^"]|"")*') AS rejected,
       list_transform(fields, lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN field END) AS cells
FROM csv_lines JOIN csv_headers USING (file_name)
WHERE NOT is_header
