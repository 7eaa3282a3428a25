-- The distinct products sold on each invoice.
SELECT DISTINCT invoice_number AS basket, stock_code AS item
FROM user_purchase
WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
