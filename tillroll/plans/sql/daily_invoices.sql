SELECT DISTINCT invoice_number, invoice_date, day_of_week, batch_date
FROM ({{plans/enriched_lines}})
