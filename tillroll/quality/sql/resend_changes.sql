SELECT batch_date,
       invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       count(*) FILTER (NOT resent) AS old_count, count(*) FILTER (resent) AS new_count
FROM (SELECT *, false AS resent FROM user_purchase SEMI JOIN purchase_resends USING (batch_date)
      UNION ALL BY NAME
      SELECT *, true AS resent FROM ({{operators/latest_resends}}))
GROUP BY ALL
HAVING old_count <> new_count
