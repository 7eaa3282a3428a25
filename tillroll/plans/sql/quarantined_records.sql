SELECT batch_date, raw_line, fault
FROM ({{operators/checked_records}})
WHERE from_last = 1 AND fault IS NOT NULL
