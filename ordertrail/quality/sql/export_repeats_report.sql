WITH records AS (
    SELECT 'funnel_events' AS source, * FROM funnel_events
    UNION ALL BY NAME SELECT 'pos_lines' AS source, * FROM pos_lines
    UNION ALL BY NAME SELECT 'bills' AS source, * FROM bills
), traced AS (
    SELECT source, file_name, row_number() OVER copies = 1 AS is_original,
           first_value(file_name) OVER copies AS original_file
    FROM (SELECT source, seq, file_name, row(*COLUMNS(* EXCLUDE (seq, file_name, landed_at))) AS record FROM records)
    WINDOW copies AS (PARTITION BY record ORDER BY seq)
)
SELECT source, file_name, count(*) AS total_rows, count(*) FILTER (is_original) AS originals,
       count(*) FILTER (NOT is_original AND original_file = file_name) AS repeats_same_file,
       count(*) FILTER (original_file <> file_name) AS repeats_other_file
FROM traced
GROUP BY source, file_name
