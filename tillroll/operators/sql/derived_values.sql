-- A select list: a line's total and weekday.
CAST(round(CAST(quantity AS DECIMAL(20, 0)) * unit_price, 2) AS DECIMAL(19, 2)) AS total_amount,
CAST(dayofweek(invoice_date) + 1 AS INTEGER) AS day_of_week
