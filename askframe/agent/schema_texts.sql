declared_tables AS (
    SELECT domain_name, unnest(table_schemas) AS t, generate_subscripts(table_schemas, 1) AS table_no FROM agent_domains
), declared_columns AS (
    SELECT *, [concat('''', v.code, ''' = ', v.meaning) FOR v IN c.allowed_values IF v IS NOT NULL] AS allowed
    FROM (SELECT domain_name, table_no, unnest(t.column_list) AS c, generate_subscripts(t.column_list, 1) AS column_no
          FROM declared_tables)
), schema_lines AS (
    SELECT domain_name, table_no, 0 AS column_no,
           concat('Table: ', t.table_name, E'\nDescription: ' || nullif(t.description, ''), E'\nColumns:') AS line
    FROM declared_tables WHERE t IS NOT NULL
    UNION ALL
    SELECT domain_name, table_no, column_no,
           concat('  - ', c.column_name, ' (', c.data_type, '): ', c.description,
                  if(len(allowed) > 0, ' [Allowed: ' || array_to_string(allowed, ', ') || ']', ''),
                  if(list_count(c.rules) > 0, ' [Constraints: ' || array_to_string(c.rules, ', ') || ']', ''),
                  ' [Format: ' || nullif(c.formatting, '') || ']')
    FROM declared_columns WHERE c IS NOT NULL
), schema_texts AS (
    SELECT domain_name, count(block)::INT AS table_count,
           coalesce(string_agg(block, E'\n\n' ORDER BY table_no), '') AS schema_text
    FROM agent_domains
    LEFT JOIN (SELECT domain_name, table_no, string_agg(line, E'\n' ORDER BY column_no) AS block
               FROM schema_lines GROUP BY ALL) USING (domain_name)
    GROUP BY domain_name
)
