WITH columns AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM csv_headers
    WHERE ends_with(file_name, '.csv')
), column_values AS (
    SELECT c.*, r.seq, r.cells[column_no] AS value
    FROM columns c LEFT JOIN csv_records r ON r.file_name = c.file_name AND NOT r.rejected
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(value) AS filled, count(seq) - count(value) AS nulls
FROM column_values
GROUP BY file_name, column_no, column_name
