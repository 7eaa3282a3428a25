SELECT uploads.batch_date, upload_id, count(raw_line) AS sales_rows,
       count(DISTINCT (invoice_number, invoice_date)) FILTER (raw_line IS NOT NULL) AS invoice_rows,
       count(DISTINCT (customer_id, country)) FILTER (raw_line IS NOT NULL) AS customer_rows,
       coalesce(sum(total_amount), 0) AS revenue
FROM ({{sources/current_uploads}}) AS uploads
LEFT JOIN ({{operators/landed_silver}}) USING (upload_id)
GROUP BY ALL
