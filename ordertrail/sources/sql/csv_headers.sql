SELECT file_name, seq AS header_seq,
       list_transform(fields, lambda name: trim(ltrim(name, chr(65279)), ' ')) AS header,
       CASE WHEN file_name GLOB 'funnelanalysis*.csv' THEN 'events'
            WHEN file_name GLOB 'response_*.csv' THEN 'bills'
            WHEN file_name GLOB 'data*.csv' THEN 'pos'
            ELSE 'other' END AS kind
FROM csv_lines
WHERE is_header
