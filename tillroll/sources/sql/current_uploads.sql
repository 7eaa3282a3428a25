-- The last upload of each batch date.
SELECT * FROM ({{sources/dated_uploads}}) WHERE batch_date IS NOT NULL AND from_last = 1
