-- The records of every dated upload, as fields and as the declared columns' texts.
SELECT *, list_transform(positions, lambda position: fields[position]) AS texts
FROM (SELECT upload_id, raw_line, {{operators/fields_of_line}} AS fields
      FROM (SELECT *, raw_line AS line FROM landing_lines WHERE trim(raw_line, ' ') <> ''))
JOIN ({{operators/upload_headers}}) USING (upload_id)
