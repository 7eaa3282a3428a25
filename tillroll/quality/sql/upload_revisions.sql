WITH revisions AS (
    SELECT upload_id, batch_date,
           lead(upload_id) OVER (PARTITION BY batch_date ORDER BY from_last) AS replaces
    FROM ({{sources/dated_uploads}})
    WHERE batch_date IS NOT NULL
    QUALIFY replaces IS NOT NULL
),
lines AS (
    SELECT upload_id AS source, invoice_number, stock_code, detail, quantity, invoice_date,
           unit_price, customer_id, country, total_amount
    FROM ({{operators/loose_records}})
),
newer AS (SELECT * EXCLUDE (source) FROM revisions JOIN lines ON source = upload_id),
older AS (SELECT * EXCLUDE (source) FROM revisions JOIN lines ON source = replaces),
changes AS (
    SELECT upload_id, true AS is_added, total_amount FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL
    SELECT upload_id, false, -total_amount FROM (FROM older EXCEPT ALL FROM newer)
)
SELECT revisions.*, count(*) FILTER (is_added) AS added_lines,
       count(*) FILTER (NOT is_added) AS removed_lines,
       coalesce(sum(total_amount), 0) AS revenue_change
FROM revisions LEFT JOIN changes USING (upload_id)
GROUP BY ALL
