SELECT batch_date, row_index,
       invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       total_amount, day_of_week
FROM ({{operators/landed_silver}})
