WITH serials AS (
    SELECT CAST(ltrim(invoice_number, 'C') AS BIGINT) AS serial, min(batch_date) AS batch_date
    FROM user_purchase
    WHERE regexp_full_match(invoice_number, 'C?[0-9]{1,18}')
    GROUP BY ALL
)
SELECT serial + 1 AS first_missing, lead(serial) OVER in_order - 1 AS last_missing,
       last_missing - serial AS missing_count,
       batch_date AS batch_before, lead(batch_date) OVER in_order AS batch_after
FROM serials
WINDOW in_order AS (ORDER BY serial)
QUALIFY missing_count > 0
