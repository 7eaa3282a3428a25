SELECT digest || '-' || row_number() OVER (PARTITION BY digest) AS id, * EXCLUDE (digest)
FROM (SELECT *, sha256(concat_ws('|',
           'batch_date:' || strlen(batch_date::VARCHAR) || ':' || batch_date,
           'customer_id:' || strlen(customer_id::VARCHAR) || ':' || customer_id,
           'detail:' || strlen(detail::VARCHAR) || ':' || detail,
           'invoice_number:' || strlen(invoice_number::VARCHAR) || ':' || invoice_number,
           'quantity:' || strlen(quantity::VARCHAR) || ':' || quantity,
           'stock_code:' || strlen(stock_code::VARCHAR) || ':' || stock_code,
           'total_amount:' || strlen(total_amount::VARCHAR) || ':' || total_amount,
           'unit_price:' || strlen(unit_price::VARCHAR) || ':' || unit_price))[1:32] AS digest
      FROM ({{plans/sales_without_ids}}))
