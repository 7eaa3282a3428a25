SELECT stock_code, count(*) AS line_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM user_purchase
WHERE stock_code IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1
