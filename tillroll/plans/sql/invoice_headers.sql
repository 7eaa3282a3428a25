SELECT invoice_number, min(invoice_date) AS opened_at, max(invoice_date) AS closed_at,
       count(*) AS line_count, count(DISTINCT batch_date) AS batch_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM ({{plans/enriched_lines}})
WHERE invoice_number IS NOT NULL
GROUP BY invoice_number
