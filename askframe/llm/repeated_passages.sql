WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT doc_id, place, hex(data[place:place]) AS byte, data[place:place + 49] AS following
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
), windows AS (
    SELECT *, octet_length(following) = 50 AND min(doc_id) OVER (PARTITION BY following) < doc_id AS is_repeat
    FROM bytes
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS is_removed,
           coalesce(bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS after_cut
    FROM windows
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND NOT after_cut) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
