WITH lines AS (
    SELECT *, customer_id IS NOT NULL AND max(batch_date) OVER (PARTITION BY customer_id)
              < (SELECT max(batch_date) - 7 FROM ({{sources/current_uploads}})) AS is_erased
    FROM ({{operators/landed_silver}})
),
erased AS (
    SELECT batch_date, invoice_number, country, total_amount,
           CASE WHEN NOT is_erased THEN customer_id END AS customer_id,
           CASE WHEN NOT is_erased THEN raw_line ELSE array_to_string(list_transform(
               regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda field, place: if(place = list_position(names, 'customer_id'), '', field)),
               ',')
           END AS raw_line
    FROM lines
)
SELECT 'bronze' AS table_name, batch_date, raw_line, NULL AS invoice_number, NULL AS customer_id,
       NULL AS country, NULL AS total_amount
FROM erased
UNION ALL
SELECT unnest(['silver', 'sales']), batch_date, NULL, invoice_number, customer_id, NULL,
       total_amount
FROM erased
UNION ALL
SELECT DISTINCT 'customers', batch_date, NULL::VARCHAR, NULL::VARCHAR, customer_id, country,
       NULL::DECIMAL(19, 2)
FROM erased
