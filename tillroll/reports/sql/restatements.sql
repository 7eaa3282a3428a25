WITH lines AS (
    SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month
    FROM (SELECT *, 'first' AS edition FROM ({{plans/enriched_lines}})
          UNION ALL BY NAME
          SELECT *, 'current' AS edition FROM ({{plans/lines_in_force}}))
),
months AS (
    SELECT sale_month,
           coalesce(sum(total_amount) FILTER (edition = 'first'), 0) AS first_revenue,
           coalesce(sum(total_amount) FILTER (
               edition = 'first' AND batch_date >= sale_month + INTERVAL 1 MONTH), 0) AS late,
           coalesce(sum(total_amount) FILTER (edition = 'current'), 0) AS current_revenue
    FROM lines
    GROUP BY ALL
)
SELECT sale_month, first_revenue - late AS closing_revenue, late AS late_revenue,
       current_revenue - first_revenue AS resend_change, current_revenue
FROM months
