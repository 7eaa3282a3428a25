WITH lines AS (
    SELECT *,
           count(DISTINCT invoice_date) OVER (PARTITION BY batch_date, invoice_number) AS times,
           count(DISTINCT detail) OVER (PARTITION BY batch_date, stock_code) AS details
    FROM user_purchase
)
SELECT batch_date, count(*) AS line_count,
       count(*) - count(DISTINCT (invoice_number, stock_code, detail, quantity, invoice_date,
                                  unit_price, customer_id, country)) AS repeated_lines,
       count(*) FILTER (customer_id IS NULL) AS guest_lines,
       count(*) FILTER (quantity < 0) AS return_lines,
       count(*) FILTER (unit_price = 0) AS free_lines,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS unvalued_lines,
       count(DISTINCT [invoice_number]) FILTER (times <> 1) AS date_violations,
       count(DISTINCT [stock_code]) FILTER (details <> 1) AS detail_violations
FROM lines
GROUP BY batch_date
