SELECT 'invoice_date' AS check_name, invoice_number AS key_value, unique_dates AS distinct_values
FROM ({{quality/invoice_date_violations}})
UNION ALL
SELECT 'stock_detail', * FROM ({{quality/stock_detail_violations}})
