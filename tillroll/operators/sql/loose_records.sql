-- The records of every dated upload, read loosely and enriched.
SELECT *, {{operators/derived_values}}
FROM (SELECT * REPLACE (
                 TRY_CAST(regexp_extract(texts[4], '^ *([+-]?\d+)(\.0)? *$', 1) AS INTEGER)
                     AS quantity,
                 CAST(TRY_CAST(regexp_extract(texts[7], '^ *([+-]?\d+)(\.0)? *$', 1) AS INTEGER)
                      AS BIGINT) AS customer_id),
             CASE WHEN names[1] IS NULL AND header_line <> ''
                  THEN TRY_CAST(regexp_extract(fields[1], '^ *([+-]?\d+)(\.0)? *$', 1) AS INTEGER)
             END AS row_index
      FROM ({{operators/checked_records}}))
