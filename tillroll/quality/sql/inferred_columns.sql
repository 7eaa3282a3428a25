WITH header AS (
    SELECT upload_id, batch_date, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM ({{operators/upload_headers}})
    WHERE from_last = 1 AND header_line <> ''
),
cells AS (
    SELECT header.*, fields[place] AS text
    FROM header LEFT JOIN ({{operators/landed_records}}) USING (upload_id)
),
counts AS (
    SELECT batch_date, place, name, count(text) AS filled,
           count(TRY_CAST(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS INTEGER)) AS ints,
           count(TRY_CAST(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS BIGINT)) AS bigints,
           count(*) FILTER (regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
               AS doubles,
           count(TRY_CAST(text AS TIMESTAMP))
               FILTER (regexp_full_match(text, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)? *'))
               AS times
    FROM cells
    GROUP BY ALL
)
SELECT batch_date, CAST(place - 1 AS INTEGER) AS column_index,
       coalesce(name, '_c' || column_index) AS column_name,
       CASE filled WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
                   WHEN doubles THEN 'double' WHEN times THEN 'timestamp' ELSE 'string'
       END AS inferred_type
FROM counts
