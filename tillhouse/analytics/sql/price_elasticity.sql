WITH $layers,
centred AS (
    SELECT category_id, product_id, min(price) OVER w < max(price) OVER w AS varied,
           ln(price) - avg(ln(price)) OVER w AS x, ln(qty) - avg(ln(qty)) OVER w AS y
    FROM sales WHERE price > 0 WINDOW w AS (PARTITION BY product_id)
)
SELECT category_id, count(*) AS line_count, count(DISTINCT product_id) FILTER (varied) AS varied_products,
       if(varied_products > 0, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY category_id
