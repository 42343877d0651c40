WITH words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS all_words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS length
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, length = 13 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows
), covered AS (
    SELECT doc_id, word, place,
           bool_or(is_repeat) OVER (in_order ROWS 12 PRECEDING) AS removed,
           bool_or(is_repeat) OVER (in_order ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS previous_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
       (count(*) FILTER (removed AND previous_removed IS NOT TRUE))::INT AS n_repeats
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
