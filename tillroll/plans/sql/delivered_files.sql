WITH days AS (
    SELECT *,
           coalesce(list_aggregate(list_transform(extra_names, lambda name:
               CASE WHEN regexp_matches(name, '[",]') THEN '"' || replace(name, '"', '""') || '"'
                    ELSE name END || ','), 'string_agg', ''), '') AS extras
    FROM ({{streaming/gold_rows_by_upload}})
    JOIN (SELECT upload_id, extra_names FROM ({{operators/upload_headers}})) USING (upload_id)
)
SELECT 'gold/' || unnest(['sales', 'invoices', 'customers']) || strftime(batch_date, '_%d%m%Y.csv')
           AS file_name,
       batch_date,
       unnest(['id,invoice_number,stock_code,detail,quantity,unit_price,customer_id,'
                   || extras || 'total_amount',
               'invoice_number,invoice_date,day_of_week',
               'customer_id,country']) AS header_line,
       unnest([sales_rows, invoice_rows, customer_rows]) AS row_count
FROM days
