WITH marked AS (
    SELECT *,
           invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM ({{plans/enriched_lines}})
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                  AS visit
    FROM marked
)
SELECT customer_id, min(invoice_date) AS started_at, max(invoice_date) AS ended_at,
       count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue
FROM numbered
GROUP BY customer_id, visit
