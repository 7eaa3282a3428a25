WITH ranked AS (
    SELECT stock_code, sum(total_amount) AS revenue,
           row_number() OVER best_first AS revenue_rank,
           sum(sum(total_amount)) OVER best_first AS so_far,
           sum(sum(total_amount)) OVER () AS overall
    FROM ({{plans/enriched_lines}})
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
    HAVING revenue > 0
    WINDOW best_first AS (ORDER BY sum(total_amount) DESC, stock_code)
)
SELECT stock_code, revenue, revenue_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
