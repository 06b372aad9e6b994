-- include agent/routed_requests.sql
, replies AS (
    SELECT request_id, domain_name, source_kind, row_cap, blocked_functions,
           generate_subscripts(sql_replies, 1)::INT AS attempt,
           trim(regexp_replace(coalesce(unnest(sql_replies), ''), '[\pZ\t-\r\x85]+', ' ', 'g')) AS t
    FROM routed_requests
), opened AS (
    SELECT * REPLACE (trim(regexp_replace(t, '^```([sS][qQ][lL])?', '')) AS t), t LIKE '```%' AS fenced FROM replies
), closed AS (
    SELECT * REPLACE (if(fenced AND t LIKE '%```', trim(t[:-4]), t) AS t, fenced AND opened.t LIKE '%```' AS fenced)
    FROM opened
), opened_again AS (
    SELECT * REPLACE (if(fenced, trim(regexp_replace(t, '^```([sS][qQ][lL])?', '')), t) AS t,
                      fenced AND closed.t LIKE '```%' AS fenced)
    FROM closed
), cleaned_statements AS (
    SELECT * EXCLUDE (t, fenced), trim(rtrim(if(fenced AND t LIKE '%```', trim(t[:-4]), t), ';')) AS statement
    FROM opened_again
)
