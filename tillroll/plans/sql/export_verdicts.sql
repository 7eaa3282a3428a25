SELECT export_name, count(line_id) AS record_count, count(fault) AS bad_records,
       min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line,
       arg_min(fault, line_id) AS first_fault,
       count(fault) = 0 AS loadable
FROM (SELECT DISTINCT export_name FROM export_lines)
LEFT JOIN ({{operators/export_records}}) USING (export_name)
GROUP BY export_name
