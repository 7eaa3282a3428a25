-- The dated, paid lines of known customers.
SELECT * FROM ({{plans/enriched_lines}})
WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
