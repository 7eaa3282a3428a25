WITH cells AS (
    -- A value as text, and as a number where that and not the text gives its order.
    SELECT unnest(['invoice_number', 'stock_code', 'detail', 'quantity', 'invoice_date',
                   'unit_price', 'customer_id', 'country']) AS column_name,
           unnest([invoice_number, stock_code, detail, quantity::VARCHAR,
                   strftime(invoice_date, '%Y-%m-%d %H:%M:%S.%f'), unit_price::VARCHAR,
                   customer_id::VARCHAR, country]) AS text,
           unnest([NULL, NULL, NULL, quantity, NULL, unit_price, customer_id, NULL]) AS number,
           count(batch_date) AS lines
    FROM (SELECT 1) LEFT JOIN user_purchase ON true
    GROUP BY invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id,
             country
)
SELECT column_name,
       CAST(coalesce(sum(lines) FILTER (text IS NULL), 0) AS BIGINT) AS null_count,
       count(text) AS distinct_count,
       CAST(coalesce(max(lines) FILTER (text IS NOT NULL), 0) AS BIGINT) AS top_count,
       first(text ORDER BY number, text) FILTER (text IS NOT NULL) AS min_value,
       last(text ORDER BY number, text) FILTER (text IS NOT NULL) AS max_value,
       CAST(max(length(text))
            FILTER (column_name IN ('invoice_number', 'stock_code', 'detail', 'country'))
            AS INTEGER) AS max_length
FROM (SELECT column_name, text, number, sum(lines) AS lines FROM cells GROUP BY ALL)
GROUP BY column_name
