SELECT date_trunc('hour', invoice_date) AS hour_start, country, count(*) AS line_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM ({{plans/enriched_lines}})
WHERE invoice_date IS NOT NULL
GROUP BY ALL
