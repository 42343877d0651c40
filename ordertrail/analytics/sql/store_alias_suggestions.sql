-- DuckDB measures edit distance in bytes, so each character beyond ASCII is first given a byte of its own.
WITH unknown AS (
    SELECT store_name AS name, count(*) AS event_rows
    FROM funnel_events
    WHERE store_name IS NOT NULL
      AND store_name NOT IN (SELECT spelling FROM store_aliases UNION SELECT store_name FROM listed_shops)
    GROUP BY store_name
), listed AS (
    SELECT DISTINCT store_name AS name FROM listed_shops
), alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter FROM listed)
), spare AS (
    SELECT string_agg(chr(code::INT), '') AS letters
    FROM (SELECT unnest(range(65, 91) || range(14, 32)) AS code)
), folded AS (
    SELECT name,
           regexp_replace(
               translate(trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '),
                         (FROM alphabet), (FROM spare)),
               '[^\x00-\x7f]', chr(127), 'g') AS text
    FROM (SELECT name FROM unknown UNION SELECT name FROM listed)
), close AS (
    SELECT u.name, l.name AS suggested_name, levenshtein(u.text, l.text)::INT AS distance
    FROM (FROM folded SEMI JOIN unknown USING (name)) u
    JOIN (FROM folded SEMI JOIN listed USING (name)) l ON length(l.text) BETWEEN length(u.text) - 2 AND length(u.text) + 2
    QUALIFY row_number() OVER (PARTITION BY u.name ORDER BY distance, l.name) = 1
)
SELECT name AS unknown_name, event_rows, suggested_name, distance
FROM unknown LEFT JOIN (FROM close WHERE distance <= 2) USING (name)
