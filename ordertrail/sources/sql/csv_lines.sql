SELECT seq, file_name, landed_at, line_text,
       seq = min(seq) OVER (PARTITION BY file_name) AS is_header,
       list_transform(
           regexp_extract_all(if(is_header, ltrim(line_text, chr(65279)), line_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM landing_lines
WHERE line_text <> ''
