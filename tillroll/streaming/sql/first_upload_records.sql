SELECT batch_date, file_name, raw_line
FROM (SELECT * FROM ({{sources/dated_uploads}})
      QUALIFY from_last = max(from_last) OVER (PARTITION BY file_name))
JOIN landing_lines USING (upload_id)
WHERE batch_date IS NOT NULL AND trim(raw_line, ' ') <> ''
