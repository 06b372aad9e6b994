campus_lists AS (
    SELECT file_id, key AS list, json_extract(value, '$[*]') AS listed
    FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc
          FROM json_bundles WHERE dataset = 'campus'), json_each(doc)
    WHERE json_type(doc) = 'OBJECT'
), campus_entries AS MATERIALIZED (
    SELECT list, file_id, entry_no,
           CASE WHEN json_type(e, 'id') = 'VARCHAR' THEN e ->> 'id' END AS id,
           CASE WHEN json_type(e, 'name') = 'VARCHAR' THEN e ->> 'name' END AS name,
           CASE WHEN json_type(e, 'dept_name') = 'VARCHAR' THEN e ->> 'dept_name' END AS dept_name,
           CASE WHEN json_type(e, 's_id') = 'VARCHAR' THEN e ->> 's_id' END AS s_id,
           CASE WHEN json_type(e, 'i_id') = 'VARCHAR' THEN e ->> 'i_id' END AS i_id,
           CASE WHEN json_type(e, 'course_id') = 'VARCHAR' THEN e ->> 'course_id' END AS course_id,
           CASE WHEN json_type(e, 'prereq_id') = 'VARCHAR' THEN e ->> 'prereq_id' END AS prereq_id,
           CASE WHEN json_type(e, 'title') = 'VARCHAR' THEN e ->> 'title' END AS title,
           CASE WHEN json_type(e, 'sec_id') = 'VARCHAR' THEN e ->> 'sec_id' END AS sec_id,
           CASE WHEN json_type(e, 'semester') = 'VARCHAR' THEN e ->> 'semester' END AS semester,
           CASE WHEN json_type(e, 'building') = 'VARCHAR' THEN e ->> 'building' END AS building,
           CASE WHEN json_type(e, 'room_number') = 'VARCHAR' THEN e ->> 'room_number' END AS room_number,
           CASE WHEN json_type(e, 'grade') = 'VARCHAR' THEN e ->> 'grade' END AS grade,
           CASE WHEN json_type(e, 'salary') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e ->> 'salary')::DOUBLE
           END AS salary,
           CASE WHEN json_type(e, 'tot_cred') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'tot_cred' AS BIGINT) END AS tot_cred,
           CASE WHEN json_type(e, 'credits') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'credits' AS BIGINT) END AS credits,
           CASE WHEN json_type(e, 'year') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'year' AS BIGINT) END AS year
    FROM (SELECT list, file_id, unnest(listed) AS e, generate_subscripts(listed, 1) AS entry_no FROM campus_lists)
)
