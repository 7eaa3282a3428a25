SELECT batch_date, file_name, header_line, raw_line
FROM ({{sources/current_uploads}}) JOIN landing_lines USING (upload_id)
WHERE trim(raw_line, ' ') <> ''
