SELECT batch_date,
       TRY_CAST(regexp_extract(texts[4], '^ *[-+.\deE]+ *$') AS DOUBLE) AS quantity,
       TRY_CAST(regexp_extract(texts[6], '^ *[-+.\deE]+ *$') AS DOUBLE) AS unit_price,
       -- Going through text rounds the product's shortest decimal form.
       CAST(CAST(round(CAST(CAST(quantity * unit_price AS VARCHAR) AS DECIMAL(38, 20)), 2)
                 AS VARCHAR) AS DOUBLE) AS total_amount,
       CASE WHEN regexp_matches(texts[5], '^ *\d{4}-\d\d-\d\d([ T]\d\d?:\d\d(:\d\d(\.\d+)?)?)? *$')
            THEN CAST(dayofweek(TRY_CAST(texts[5] AS TIMESTAMP)) + 1 AS INTEGER) END AS day_of_week
FROM ({{operators/landed_records}})
WHERE from_last = 1
