SELECT * FROM user_purchase
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY
    invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country)
