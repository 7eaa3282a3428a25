-- The records of each date's last upload, read loosely and enriched.
SELECT * FROM ({{operators/loose_records}}) WHERE from_last = 1
