SELECT day_of_week, CAST(hour(invoice_date) AS INTEGER) AS hour_of_day, count(*) AS line_count,
       count(DISTINCT invoice_number) AS invoice_count, coalesce(sum(total_amount), 0) AS revenue
FROM ({{plans/enriched_lines}})
GROUP BY ALL
