WITH offenders(check_name, id) AS (
    SELECT 'order_repeated', order_id FROM silver_orders WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
    UNION ALL
    SELECT 'fact_repeated', order_item_id FROM described_facts GROUP BY 2 HAVING count(*) > 1
    UNION ALL
    SELECT 'order_null', order_item_id FROM silver_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'customer_null', order_item_id FROM silver_order_items WHERE customer_id IS NULL
    UNION ALL
    SELECT 'customer_unknown', order_item_id
    FROM silver_order_items ANTI JOIN silver_dim_customer_scd2 USING (customer_id)
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'customer_deleted', order_item_id
    FROM silver_order_items
    SEMI JOIN silver_dim_customer_scd2 USING (customer_id)
    ANTI JOIN current_customers USING (customer_id)
    UNION ALL
    SELECT 'product_unknown', order_item_id FROM silver_order_items ANTI JOIN current_products USING (product_id)
    UNION ALL
    SELECT 'date_unknown', order_item_id
    FROM silver_order_items
    WHERE (year(order_date) BETWEEN 2020 AND 2029) IS NOT TRUE)
SELECT check_name, count(id) AS violations, min(id) AS first_id
FROM unnest(['order_repeated', 'fact_repeated', 'order_null', 'customer_null', 'customer_unknown',
             'customer_deleted', 'product_unknown', 'date_unknown']) checks(check_name)
LEFT JOIN offenders USING (check_name)
GROUP BY 1
