WITH moments AS (
    SELECT customer_id, invoice_date AS valid_from, min(country) AS country
    FROM user_purchase
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT * FROM moments
    QUALIFY country IS DISTINCT FROM
        lag(country) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       country, valid_to IS NULL AS is_current
FROM moves
