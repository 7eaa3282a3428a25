WITH sales AS (
    SELECT *,
           count(DISTINCT [invoice_date]) FILTER (invoice_number IS NOT NULL)
               OVER (PARTITION BY batch_date, invoice_number) AS invoice_rows,
           count(DISTINCT [country]) FILTER (customer_id IS NOT NULL)
               OVER (PARTITION BY batch_date, customer_id) AS customer_rows,
           invoice_rows * customer_rows AS matches
    FROM user_purchase
)
SELECT batch_date, count(*) AS sales_rows, CAST(sum(matches) AS BIGINT) AS joined_rows,
       count(*) FILTER (matches = 0) AS lost_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       count(DISTINCT invoice_number) FILTER (invoice_rows > 1) AS ambiguous_invoices,
       count(DISTINCT customer_id) FILTER (customer_rows > 1) AS ambiguous_customers
FROM sales
GROUP BY batch_date
