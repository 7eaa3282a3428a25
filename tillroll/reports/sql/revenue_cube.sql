WITH sales AS (
    SELECT total_amount,
           min(country) FILTER (customer_id IS NOT NULL)
               OVER (PARTITION BY batch_date, customer_id) AS country,
           min(CAST(date_trunc('month', invoice_date) AS DATE)) FILTER (invoice_number IS NOT NULL)
               OVER (PARTITION BY batch_date, invoice_number) AS sale_month
    FROM ({{plans/enriched_lines}})
)
SELECT CASE grouping(country, sale_month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country'
                                          WHEN 2 THEN 'month' ELSE 'all' END AS grain,
       country, sale_month, count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue
FROM sales
GROUP BY CUBE (country, sale_month)
HAVING count(*) > 0
