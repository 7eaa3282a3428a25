SELECT delay_days, count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue,
       CASE WHEN delay_days IS NOT NULL
            THEN sum(count(*)) OVER (ORDER BY delay_days NULLS LAST)
                 / sum(count(delay_days)) OVER ()
       END AS arrived_share
FROM (SELECT *, CAST(batch_date - CAST(invoice_date AS DATE) AS INTEGER) AS delay_days
      FROM ({{plans/enriched_lines}}))
GROUP BY delay_days
