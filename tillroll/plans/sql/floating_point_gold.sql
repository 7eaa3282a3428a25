WITH kinds AS (
    SELECT batch_date, [
        arg_min(inferred_type, column_index) FILTER (column_name = 'invoice_number'),
        arg_min(inferred_type, column_index) FILTER (column_name = 'invoice_date'),
        arg_min(inferred_type, column_index) FILTER (column_name = 'customer_id'),
        arg_min(inferred_type, column_index) FILTER (column_name = 'country')] AS kinds
    FROM ({{quality/inferred_columns}})
    GROUP BY batch_date
),
-- Different texts are one value where the day's type makes them equal.
typed AS (
    SELECT batch_date,
           [CASE pair[2] WHEN 'string' THEN pair[1]
                         WHEN 'timestamp' THEN CAST(TRY_CAST(pair[1] AS TIMESTAMP) AS VARCHAR)
                         ELSE CAST(TRY_CAST(pair[1] AS DOUBLE) AS VARCHAR) END
            FOR pair IN list_zip(list_select(texts, [1, 5, 7, 8]), kinds)] AS v
    FROM ({{operators/landed_records}}) LEFT JOIN kinds USING (batch_date)
    WHERE from_last = 1
),
figures AS (
    SELECT batch_date, 'sales' AS gold_table, count(*) AS row_count, count(*) AS key_count,
           sum(CAST(total_amount AS DECIMAL(38, 2))) AS revenue
    FROM ({{plans/floating_point_silver}})
    GROUP BY batch_date
    UNION ALL
    SELECT batch_date, 'invoices', count(DISTINCT v[1:2]), count(DISTINCT v[1]), NULL
    FROM typed GROUP BY batch_date
    UNION ALL
    SELECT batch_date, 'customers', count(DISTINCT v[3:4]), count(DISTINCT v[3]), NULL
    FROM typed GROUP BY batch_date
)
SELECT batch_date, gold_table,
       coalesce(row_count, 0) AS row_count, coalesce(key_count, 0) AS key_count,
       CASE gold_table WHEN 'sales' THEN coalesce(revenue, 0) END AS revenue
FROM (
    SELECT batch_date, unnest(['sales', 'invoices', 'customers']) AS gold_table
    FROM ({{sources/current_uploads}})
) LEFT JOIN figures USING (batch_date, gold_table)
