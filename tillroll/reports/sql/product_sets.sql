WITH RECURSIVE contents AS ({{operators/basket_contents}}),
total AS (SELECT count(DISTINCT basket) AS baskets FROM contents),
-- One row for each frequent set and each basket that holds it.
occurrences (basket, stock_codes) AS (
    SELECT basket, [item] FROM contents
    QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT greatest(10, baskets / 1000) FROM total)
    UNION ALL
    SELECT basket, list_append(stock_codes, item)
    FROM occurrences JOIN contents USING (basket)
    WHERE item > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, item)
            >= (SELECT greatest(10, baskets / 1000) FROM total)
)
SELECT stock_codes, CAST(len(stock_codes) AS INTEGER) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT baskets FROM total) AS support
FROM occurrences
WHERE len(stock_codes) > 1
GROUP BY stock_codes
