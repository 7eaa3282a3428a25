SELECT batch_date, texts[1] AS invoice_number, texts[2] AS stock_code, texts[3] AS detail,
       texts[4] AS quantity, texts[5] AS invoice_date, texts[6] AS unit_price,
       texts[7] AS customer_id, texts[8] AS country
FROM ({{operators/landed_records}})
WHERE from_last = 1 AND batch_date = (SELECT max(batch_date) FROM ({{sources/dated_uploads}}))
