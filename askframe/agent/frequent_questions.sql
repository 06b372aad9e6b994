SELECT lower(trim(regexp_replace(question, '[\pZ\t-\r\x85]+', ' ', 'g'))) AS question_text, count(*) AS approx_count
FROM (SELECT DISTINCT * FROM agent_requests)
GROUP BY question_text
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
