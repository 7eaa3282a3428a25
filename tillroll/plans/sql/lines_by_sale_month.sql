SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month, count(*) AS line_count,
       count(DISTINCT batch_date) AS batch_count, coalesce(sum(total_amount), 0) AS revenue
FROM ({{plans/enriched_lines}})
GROUP BY ALL
