WITH silver AS ({{operators/landed_silver}})
SELECT gold_table, batch_date,
       invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       total_amount, day_of_week
FROM (SELECT 'sales' AS gold_table, batch_date, invoice_number, stock_code, detail, quantity,
             unit_price, customer_id, total_amount
      FROM silver
      UNION ALL BY NAME
      SELECT DISTINCT 'invoices' AS gold_table, batch_date, invoice_number, invoice_date,
                      day_of_week
      FROM silver
      UNION ALL BY NAME
      SELECT DISTINCT 'customers' AS gold_table, batch_date, customer_id, country
      FROM silver)
