WITH RECURSIVE
-- include plans/campus/campus_entries.sql
, steps AS (
    SELECT DISTINCT course_id, prereq_id FROM campus_entries WHERE list = 'prereq' AND prereq_id IS NOT NULL
), chains(chain) AS (
    SELECT DISTINCT [course_id] FROM campus_entries WHERE list = 'course' AND dept_name = 'Computing'
    UNION ALL
    SELECT list_append(chain, prereq_id)
    FROM chains JOIN steps ON course_id = chain[-1]
    WHERE len(chain) <= 4 AND NOT list_contains(chain, prereq_id)
)
SELECT chain[1] AS course_id, chain[-1] AS prereq_id, (len(chain) - 1)::INT AS depth, chain
FROM chains
WHERE depth > 0
QUALIFY row_number() OVER (PARTITION BY course_id, prereq_id ORDER BY depth, chain) = 1
