-- A select list: the list "texts", in declared order, read strictly, and the first column at fault.
texts[1] AS invoice_number,
texts[2] AS stock_code,
texts[3] AS detail,
TRY_CAST(regexp_extract(texts[4], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS quantity,
CASE WHEN regexp_full_match(
              texts[5], ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
     THEN TRY_CAST(trim(texts[5], ' ') AS TIMESTAMP)
     WHEN regexp_full_match(texts[5], ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d *')
     THEN try_strptime(trim(texts[5], ' '), '%m/%d/%Y %H:%M') END AS invoice_date,
TRY_CAST(TRY_CAST(regexp_extract(texts[6], '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(38, 3))
         AS DECIMAL(8, 3)) AS unit_price,
CAST(TRY_CAST(regexp_extract(texts[7], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS BIGINT)
    AS customer_id,
texts[8] AS country,
CASE WHEN length(invoice_number) > 10 THEN 'invoice_number'
     WHEN length(stock_code) > 20 THEN 'stock_code'
     WHEN length(detail) > 1000 THEN 'detail'
     WHEN texts[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
     WHEN texts[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
     WHEN texts[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
     WHEN texts[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
     WHEN length(country) > 20 THEN 'country' END AS column_fault
