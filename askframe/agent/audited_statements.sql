-- include agent/cleaned_statements.sql
, masked_statements AS (
    SELECT *, $$'[^']*'?|"[^"]*"?|`[^`]*`?|/\*.*?\*/|/\*.*|--.*$$ AS span,
           trim(regexp_replace(statement, $$'[^']*'?|"[^"]*"?|`[^`]*`?|/\*.*?\*/|/\*.*|--.*$$, ' ', 'g')) AS masked,
           [upper(w) FOR w IN regexp_extract_all(masked, '\w+')] AS words,
           -- The keywords of statements that change data, schemas or rights.
           ['INSERT', 'UPDATE', 'DELETE', 'DROP', 'CREATE', 'ALTER', 'TRUNCATE', 'MERGE', 'GRANT', 'REVOKE'] AS writes
    FROM cleaned_statements
), findings AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(regexp_extract_all(statement, span)[-1], $$'.*'|".*"|`.*`|/\*.*\*/|--.*$$)
                THEN 'unclosed'
                WHEN len(words) = 0 THEN 'empty'
                WHEN words[1] NOT IN ('SELECT', 'WITH') THEN 'not_query'
                WHEN regexp_matches(masked, ';.*\w') THEN 'multiple'
                WHEN list_has_any(words, writes) THEN 'write' END AS reason,
           [w FOR w IN list_sort(writes) IF contains(' ' || upper(statement) || ' ', ' ' || w || ' ')] AS keywords,
           list_sort(list_intersect(
               [lower(c) FOR c IN regexp_extract_all(masked, '(\w+) *\(', 1)],
               -- The functions that are banned in every domain.
               ['pg_sleep', 'pg_read_file', 'pg_read_binary_file', 'pg_ls_dir', 'pg_stat_file', 'lo_import',
                'lo_export', 'sleep', 'benchmark', 'load_file', 'into_outfile', 'into_dumpfile', 'xp_cmdshell',
                'xp_fileexist', 'xp_dirtree', 'xp_regread', 'xp_regwrite', 'sp_oacreate', 'sp_oamethod', 'openrowset',
                'opendatasource', 'bulk', 'waitfor', 'session_user', 'reflect', 'java_method', 'exec', 'execute',
                'system', 'shell']
               || [lower(f) FOR f IN coalesce(blocked_functions, [])])) AS blocked_calls,
           coalesce(TRY_CAST(regexp_extract(masked, '(?i)\bLIMIT +(\d{1,18})( +OFFSET +\d{1,18})?$', 1) AS BIGINT),
                    TRY_CAST(regexp_extract(masked, '(?i)^SELECT +(?:DISTINCT +)?TOP +(\d{1,18})\b', 1) AS BIGINT))
               AS requested_limit
    FROM masked_statements
), audited_statements AS (
    SELECT *, CASE WHEN reason IN ('unclosed', 'empty') THEN 'invalid' WHEN reason IS NULL THEN 'valid' ELSE 'unsafe'
              END AS read_only_status,
           CASE WHEN statement = '' THEN 'invalid'
                WHEN upper(statement) NOT LIKE 'SELECT%' OR len(keywords) > 0 THEN 'unsafe'
                ELSE 'valid' END AS document_status,
           CASE WHEN source_kind = 'document' THEN document_status
                WHEN read_only_status = 'valid' AND len(blocked_calls) > 0 THEN 'unsafe'
                ELSE read_only_status END AS status,
           least(requested_limit, row_cap) AS effective_limit
    FROM findings
)
