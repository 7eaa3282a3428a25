WITH returned AS (SELECT *, row_number() OVER () AS line FROM user_purchase WHERE quantity < 0)
SELECT returned.invoice_number, returned.customer_id, returned.stock_code, returned.invoice_date,
       returned.quantity, sold.invoice_number AS bought_invoice, sold.invoice_date AS bought_at,
       CAST(CAST(returned.invoice_date AS DATE) - CAST(bought_at AS DATE) AS INTEGER) AS days_held
FROM returned
LEFT JOIN (SELECT * FROM user_purchase WHERE quantity > 0) AS sold
    ON sold.customer_id = returned.customer_id AND sold.stock_code = returned.stock_code
       AND sold.invoice_date <= returned.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY sold.invoice_date DESC, sold.invoice_number NULLS LAST) = 1
