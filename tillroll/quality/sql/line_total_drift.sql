SELECT batch_date, count(total_amount) AS valued_lines,
       count(*) FILTER (total_amount <> floating) AS differing_lines,
       coalesce(sum(total_amount), 0) AS exact_revenue,
       coalesce(sum(floating), 0) AS floating_revenue
-- Going through text rounds the product's shortest decimal form.
FROM (SELECT *, round(CAST(CAST(quantity * CAST(unit_price AS DOUBLE) AS VARCHAR)
                           AS DECIMAL(38, 20)), 2) AS floating
      FROM ({{plans/enriched_lines}}))
GROUP BY batch_date
