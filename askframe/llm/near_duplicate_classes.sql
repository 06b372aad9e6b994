WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(lower(content), '[^ \t-\r]+') AS words
    FROM documents
), bags AS (
    SELECT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle, count(*) AS weight,
           sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place FROM texts WHERE len(words) > 0)
    GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size - sum(least(a.weight, b.weight)))
    UNION SELECT a.doc_id, b.doc_id FROM texts a JOIN texts b USING (content)
), reachable AS (
    SELECT one AS doc_id, other AS reached FROM links
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, min(reached) AS class_id, min(reached) < doc_id AS is_duplicate FROM reachable GROUP BY doc_id
