SELECT CAST(invoice_date AS DATE) AS sale_day, count(*) AS line_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(total_amount), 0) AS revenue
FROM ({{plans/lines_in_force}})
GROUP BY ALL
