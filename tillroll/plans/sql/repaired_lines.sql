WITH agreed AS (
    SELECT lines.*,
           coalesce(invoices.opened_at, lines.invoice_date) AS agreed_time,
           coalesce(products.detail, lines.detail) AS agreed_detail
    FROM user_purchase AS lines
    LEFT JOIN ({{plans/invoice_headers}}) AS invoices USING (invoice_number)
    LEFT JOIN ({{plans/products}}) AS products USING (stock_code)
)
SELECT invoice_number, stock_code, agreed_detail AS detail, quantity, agreed_time AS invoice_date,
       unit_price, customer_id, country, batch_date,
       agreed_time IS DISTINCT FROM agreed.invoice_date AS invoice_date_repaired,
       agreed_detail IS DISTINCT FROM agreed.detail AS detail_repaired
FROM agreed
