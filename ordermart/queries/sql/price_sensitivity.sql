WITH centred AS (
    SELECT category, product_id, ln(list_price) - avg(ln(list_price)) OVER w AS x,
           ln(quantity) - avg(ln(quantity)) OVER w AS y, min(list_price) OVER w < max(list_price) OVER w AS varies
    FROM items_point_in_time
    WHERE product_found
    WINDOW w AS (PARTITION BY category, product_id))
SELECT category, count(*) AS item_count, count(DISTINCT product_id) AS products,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY 1
