SELECT stock_code, count(DISTINCT detail) AS unique_details
FROM user_purchase
GROUP BY stock_code
HAVING unique_details <> 1
