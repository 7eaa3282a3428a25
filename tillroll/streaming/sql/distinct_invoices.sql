SELECT DISTINCT invoice_number, invoice_date, day_of_week FROM ({{plans/enriched_lines}})
