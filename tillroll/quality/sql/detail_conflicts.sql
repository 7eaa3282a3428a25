WITH rivals AS (
    SELECT stock_code, detail, count(*) AS line_count,
           first(detail) OVER (PARTITION BY stock_code ORDER BY count(*) DESC, detail)
               AS main_detail
    FROM user_purchase
    WHERE stock_code IS NOT NULL AND detail IS NOT NULL
    GROUP BY stock_code, detail
    QUALIFY detail <> main_detail
),
tidied AS (
    SELECT *,
           regexp_extract_all(regexp_replace(trim(lower(detail), ' '), ' +', ' ', 'g'), '(?s).')
               AS one,
           regexp_extract_all(
               regexp_replace(trim(lower(main_detail), ' '), ' +', ' ', 'g'), '(?s).')
               AS other,
           list_distinct(one || other) AS alphabet
    FROM rivals
)
-- levenshtein counts bytes, so each code point is first replaced by a one-byte letter.
SELECT stock_code, detail, main_detail, line_count,
       CASE WHEN one = other THEN 'format'
            WHEN levenshtein(
                array_to_string([chr(list_position(alphabet, point)) FOR point IN one], ''),
                array_to_string([chr(list_position(alphabet, point)) FOR point IN other], '')) <= 2
            THEN 'typo' ELSE 'different' END AS kind
FROM tidied
