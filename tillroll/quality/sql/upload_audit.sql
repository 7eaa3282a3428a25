SELECT upload_id, file_name, batch_date,
       CASE WHEN batch_date IS NULL THEN 'stray' WHEN from_last = 1 THEN 'current'
            ELSE 'superseded' END AS status,
       count(raw_line) AS record_count, count(DISTINCT raw_line) AS distinct_records,
       CAST(CAST(landed_at AS DATE) - batch_date AS INTEGER) AS days_late
FROM ({{sources/dated_uploads}})
LEFT JOIN (SELECT * FROM landing_lines WHERE trim(raw_line, ' ') <> '') USING (upload_id)
GROUP BY ALL
