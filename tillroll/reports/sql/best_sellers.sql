SELECT country, sale_month,
       CAST(row_number() OVER (PARTITION BY country, sale_month ORDER BY revenue DESC, stock_code)
            AS INTEGER) AS revenue_rank,
       stock_code, revenue, units
FROM (SELECT country, CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month, stock_code,
             coalesce(sum(total_amount), 0) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM ({{plans/enriched_lines}})
      WHERE country IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
      GROUP BY ALL)
QUALIFY revenue_rank <= 10
