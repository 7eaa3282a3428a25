-- The records of every export, read strictly by position.
SELECT *, CASE WHEN len(texts) <> 8 THEN 'field_count' ELSE column_fault END AS fault
FROM (SELECT *, {{operators/declared_values}}
      FROM (SELECT export_name, line_id, {{operators/fields_of_line}} AS texts
            FROM (SELECT *, raw_line AS line FROM export_lines
                  QUALIFY line_id > min(line_id) OVER (PARTITION BY export_name))
            WHERE trim(line, ' ') <> ''))
