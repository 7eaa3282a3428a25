SELECT customer_id,
       first(country ORDER BY invoice_date DESC NULLS LAST, batch_date DESC, country)
           FILTER (country IS NOT NULL) AS country,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM user_purchase
WHERE customer_id IS NOT NULL
GROUP BY customer_id
