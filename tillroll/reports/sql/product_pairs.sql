WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM ({{operators/basket_contents}})
)
SELECT a.item AS code_a, b.item AS code_b, count(*) AS basket_count,
       count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 5
