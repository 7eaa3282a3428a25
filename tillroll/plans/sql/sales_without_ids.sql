SELECT invoice_number, stock_code, detail, quantity, unit_price, customer_id, total_amount,
       batch_date
FROM ({{plans/enriched_lines}})
