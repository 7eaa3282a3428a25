SELECT stock_code,
       first(detail ORDER BY uses DESC, detail) FILTER (trim(detail, ' ') <> '') AS detail,
       first(unit_price ORDER BY invoice_date DESC, unit_price DESC)
           FILTER (unit_price > 0 AND invoice_date IS NOT NULL) AS current_price,
       min(invoice_date) AS first_seen, max(invoice_date) AS last_seen,
       CAST(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS BIGINT) AS units_returned
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, detail) AS uses FROM user_purchase)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
