SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       {{operators/derived_values}}, batch_date
FROM (SELECT * FROM user_purchase WHERE batch_date NOT IN (SELECT batch_date FROM purchase_resends)
      UNION ALL BY NAME
      ({{operators/latest_resends}}))
