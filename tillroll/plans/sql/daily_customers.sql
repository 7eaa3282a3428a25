SELECT DISTINCT customer_id, country, batch_date FROM user_purchase
