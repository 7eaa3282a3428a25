WITH extras AS (
    SELECT list_distinct(flatten(list(extra_names))) AS all_names
    FROM ({{operators/upload_headers}})
    WHERE from_last = 1
)
SELECT batch_date, column_name, fields[list_position(names, column_name)] AS column_value,
       count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT *, unnest((SELECT all_names FROM extras)) AS column_name
      FROM ({{operators/landed_silver}}))
GROUP BY ALL
