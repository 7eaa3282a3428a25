SELECT invoice_number, count(DISTINCT day) AS unique_days, min(day) AS first_day,
       max(day) AS last_day
FROM (SELECT invoice_number, CAST(invoice_date AS DATE) AS day FROM user_purchase)
GROUP BY invoice_number
HAVING unique_days <> 1
