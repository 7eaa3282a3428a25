-- Every dated upload with the names in its header, and where the declared columns are among them.
SELECT * EXCLUDE (line),
       list_transform(
           ['invoice_number', 'stock_code', 'detail', 'quantity', 'invoice_date', 'unit_price',
            'customer_id', 'country'],
           lambda name: list_position(names, name)) AS positions,
       list_filter(
           names,
           lambda name, position: list_position(names, name) = position
               AND name NOT IN ('invoice_number', 'stock_code', 'detail', 'quantity',
                                'invoice_date', 'unit_price', 'customer_id', 'country',
                                'id', 'total_amount', 'day_of_week', 'batch_date')) AS extra_names
FROM (SELECT *, {{operators/fields_of_line}} AS names
      FROM (SELECT *, header_line AS line FROM ({{sources/dated_uploads}})))
WHERE batch_date IS NOT NULL
