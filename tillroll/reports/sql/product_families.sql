WITH RECURSIVE listings AS (
    SELECT DISTINCT stock_code, trim(lower(detail), ' ') AS name
    FROM user_purchase
    WHERE stock_code IS NOT NULL AND unit_price > 0 AND name <> ''
),
reachable (stock_code, relative) AS (
    SELECT DISTINCT stock_code, stock_code FROM user_purchase WHERE stock_code IS NOT NULL
    UNION
    SELECT reachable.stock_code, other.stock_code
    FROM reachable
    JOIN listings AS one ON one.stock_code = reachable.relative
    JOIN listings AS other USING (name)
)
SELECT stock_code, min(relative) AS family_code, count(*) AS family_size
FROM reachable
GROUP BY stock_code
