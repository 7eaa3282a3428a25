SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
FROM ({{operators/export_records}})
QUALIFY count(fault) OVER (PARTITION BY export_name) = 0
