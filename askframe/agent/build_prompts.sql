WITH
-- include agent/routed_requests.sql
,
-- include agent/schema_texts.sql
, example_texts AS (
    SELECT domain_name, string_agg(
               concat('Example ', n, E':\nQuestion: ', e.question, E'\nSQL: ', e.sql_query, E'\nAnswer: ', e.answer),
               E'\n\n' ORDER BY n) AS examples_text
    FROM (SELECT domain_name, unnest(examples) AS e, generate_subscripts(examples, 1) AS n FROM agent_domains)
    GROUP BY domain_name
)
SELECT request_id, domain_name, question,
       concat(strftime(day, '%Y-%m-%d (%A, %B %d, %Y), year %Y, Q'), quarter(day), ', week ', week(day))
           AS date_context,
       schema_text, coalesce(examples_text, '') AS examples_text
FROM (SELECT *, asked_at AT TIME ZONE 'UTC' AS day FROM routed_requests)
JOIN schema_texts USING (domain_name)
LEFT JOIN example_texts USING (domain_name)
