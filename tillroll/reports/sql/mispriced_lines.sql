SELECT batch_date, invoice_number, stock_code, invoice_date, unit_price,
       quantile_disc(unit_price, 0.5) OVER (PARTITION BY stock_code) AS usual_price,
       CASE WHEN unit_price > 5 * usual_price THEN 'high'
            WHEN 5 * unit_price < usual_price THEN 'low' END AS direction
FROM user_purchase
WHERE stock_code IS NOT NULL AND unit_price > 0
QUALIFY direction IS NOT NULL
