WITH history AS (
    SELECT 'export' AS origin, * FROM ({{plans/loadable_export_records}})
    UNION ALL BY NAME
    SELECT 'batch' AS origin, quantity, unit_price, invoice_date, customer_id
    FROM ({{plans/lines_in_force}})
    UNION ALL BY NAME
    SELECT 'landing' AS origin, quantity, unit_price, invoice_date, customer_id
    FROM ({{operators/landed_silver}})
)
SELECT origin, CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT *, {{operators/derived_values}} FROM history)
GROUP BY ALL
