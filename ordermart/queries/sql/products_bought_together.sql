WITH members AS (SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE order_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.order_count AS orders_a, b.order_count AS orders_b,
       pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / (orders_a::DOUBLE * orders_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
