WITH lines AS (
    SELECT doc_id, source, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS all_lines FROM documents WHERE text <> '')
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), shared AS (
    SELECT bare, true AS goes FROM trimmed WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL) AS rest,
           count(*) AS n_lines, count(goes) AS n_removed
    FROM trimmed LEFT JOIN shared USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
