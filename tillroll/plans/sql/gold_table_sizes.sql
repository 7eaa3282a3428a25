SELECT batch_date, 'sales' AS gold_table, count(*) AS row_count, count(*) AS key_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM ({{plans/enriched_lines}})
GROUP BY batch_date
UNION ALL
SELECT batch_date, 'invoices', count(DISTINCT (invoice_number, invoice_date)),
       count(DISTINCT invoice_number), NULL
FROM user_purchase
GROUP BY batch_date
UNION ALL
SELECT batch_date, 'customers', count(DISTINCT (customer_id, country)),
       count(DISTINCT customer_id), NULL
FROM user_purchase
GROUP BY batch_date
