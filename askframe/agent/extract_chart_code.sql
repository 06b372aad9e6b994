SELECT request_id,
       CASE WHEN regexp_matches(chart_reply, '(?s)```python\n.*```') THEN 'python_fence'
            WHEN regexp_matches(chart_reply, '(?s)```\n.*```') THEN 'bare_fence'
            WHEN chart_reply LIKE '%import%' AND (chart_reply LIKE '%plt%' OR chart_reply LIKE '%matplotlib%')
            THEN 'whole_text' END AS found_in,
       CASE found_in
            WHEN 'python_fence' THEN split_part(chart_reply[instr(chart_reply, E'```python\n') + 10:], '```', 1)
            WHEN 'bare_fence' THEN split_part(chart_reply[instr(chart_reply, E'```\n') + 4:], '```', 1)
            WHEN 'whole_text' THEN chart_reply END AS code
FROM (SELECT DISTINCT request_id, chart_reply FROM agent_requests WHERE chart_reply IS NOT NULL)
