-- Every upload with the date in its name, if it has one, and its place from last to first arrival.
SELECT *,
       CASE WHEN regexp_full_match(file_name, 'user_purchase1000_[0-9]{8}\.csv')
                 AND file_name[23:26] <> '0000'
            THEN CAST(try_strptime(file_name[19:26], '%d%m%Y') AS DATE) END AS batch_date,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, upload_id DESC)
           AS from_last
FROM landing_files
