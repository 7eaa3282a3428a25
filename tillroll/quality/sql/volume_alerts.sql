WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS DATE)
               AS day
    FROM user_purchase
),
days AS (
    SELECT day, count(batch_date) AS line_count
    FROM calendar LEFT JOIN user_purchase ON batch_date = day
    GROUP BY day
),
compared AS (
    SELECT today.day AS batch_date, today.line_count, median(earlier.line_count) AS baseline
    FROM days AS today LEFT JOIN days AS earlier ON today.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE WHEN line_count = 0 THEN 'missing' WHEN line_count > 2 * baseline THEN 'high'
               WHEN line_count < baseline / 2 THEN 'low' ELSE 'ok' END AS status
FROM compared
