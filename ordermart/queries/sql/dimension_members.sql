-- Each current customer and product with its surrogate key and the number of facts that carry the key.
SELECT 'customer' AS dimension, customer_id AS business_id, customer_key AS key, count(order_item_id) AS fact_rows
FROM gold_dim_customer LEFT JOIN gold_fact_order_items USING (customer_key)
GROUP BY ALL
UNION ALL
SELECT 'product', product_id, product_key, count(order_item_id)
FROM gold_dim_product LEFT JOIN gold_fact_order_items USING (product_key)
GROUP BY ALL
