WITH checked AS (SELECT *, {{operators/derived_values}} FROM ({{operators/checked_records}})),
uploads AS (
    SELECT u.batch_date, upload_id, u.landed_at, count(fault) = 0 AS accepted,
           count(raw_line) AS sales_rows, coalesce(sum(total_amount), 0) AS revenue
    FROM ({{sources/dated_uploads}}) AS u LEFT JOIN checked USING (upload_id)
    WHERE u.batch_date IS NOT NULL
    GROUP BY ALL
),
published AS (
    SELECT * FROM uploads WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY landed_at DESC, upload_id DESC) = 1
)
SELECT batch_date, upload_id AS published_upload, refused_uploads,
       coalesce(sales_rows, 0) AS sales_rows, coalesce(revenue, 0) AS revenue
FROM (SELECT batch_date, count(*) FILTER (NOT accepted) AS refused_uploads
      FROM uploads GROUP BY ALL)
LEFT JOIN published USING (batch_date)
