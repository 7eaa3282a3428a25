-- The records of every dated upload, read strictly.
SELECT *,
       CASE WHEN list_count(positions) < 8 THEN 'header'
            WHEN len(fields) <> len(names) THEN 'field_count'
            ELSE column_fault END AS fault
FROM (SELECT *, {{operators/declared_values}} FROM ({{operators/landed_records}}))
