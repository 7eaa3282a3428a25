SELECT invoice_number, count(DISTINCT invoice_date) AS unique_dates
FROM user_purchase
GROUP BY invoice_number
HAVING unique_dates <> 1
