SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER)
           AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER)
           AS spend_score
FROM (SELECT customer_id,
             CAST((SELECT max(batch_date) FROM user_purchase) - CAST(max(invoice_date) AS DATE)
                  AS INTEGER) AS recency_days,
             count(DISTINCT invoice_number) AS frequency, sum(total_amount) AS spend
      FROM ({{operators/purchases}})
      GROUP BY customer_id)
