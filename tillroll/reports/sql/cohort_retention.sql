WITH members AS (
    SELECT customer_id, invoice_date,
           min(CAST(date_trunc('month', invoice_date) AS DATE)) OVER (PARTITION BY customer_id)
               AS cohort_month
    FROM ({{operators/purchases}})
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, invoice_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM members JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
