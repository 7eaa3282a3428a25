WITH daily AS (
    SELECT country, CAST(invoice_date AS DATE) AS day, sum(total_amount) AS takings
    FROM ({{plans/enriched_lines}})
    WHERE country IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT country, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE)
                        AS sale_day
    FROM daily
    GROUP BY country
)
SELECT calendar.country, sale_day,
       coalesce(sum(takings) FILTER (day = sale_day), 0) AS revenue,
       coalesce(sum(takings) FILTER (day > sale_day - 7), 0) AS revenue_7d,
       coalesce(sum(takings), 0) AS revenue_28d
FROM calendar
LEFT JOIN daily ON daily.country = calendar.country AND day BETWEEN sale_day - 27 AND sale_day
GROUP BY ALL
