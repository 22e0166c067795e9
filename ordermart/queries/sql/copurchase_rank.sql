WITH RECURSIVE arcs AS (
    SELECT product_a AS source, product_b AS target, pair_orders FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a, pair_orders FROM products_bought_together),
nodes AS (
    SELECT source, count(*) AS neighbours, sum(pair_orders) AS strength, count(*) OVER () AS node_count
    FROM arcs
    GROUP BY 1),
scores(iteration, source, score) AS (
    SELECT 0, source, 1 / node_count FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / node_count + 0.85 * sum(score * pair_orders / strength)
    FROM scores JOIN nodes USING (source) JOIN arcs USING (source)
    WHERE iteration < 20
    GROUP BY iteration, target, node_count)
SELECT source AS product_id, neighbours, score FROM scores JOIN nodes USING (source) WHERE iteration = 20
