SELECT 'bronze_order_events' AS table_name, count(*) AS row_count, sum(quantity)::BIGINT AS units FROM order_events
UNION ALL SELECT 'bronze_customer_changes', count(*), NULL FROM customer_changes
UNION ALL SELECT 'bronze_product_changes', count(*), NULL FROM product_changes
UNION ALL SELECT 'silver_order_items', count(*), sum(quantity)::BIGINT FROM silver_order_items
UNION ALL SELECT 'silver_orders', count(*), NULL FROM silver_orders
UNION ALL SELECT 'silver_dim_customer_scd2', count(*), NULL FROM silver_dim_customer_scd2
UNION ALL SELECT 'silver_dim_product_scd2', count(*), NULL FROM silver_dim_product_scd2
UNION ALL SELECT 'gold_dim_date', DATE '2030-01-01' - DATE '2020-01-01', NULL
UNION ALL SELECT 'gold_dim_customer', count(*), NULL FROM current_customers
UNION ALL SELECT 'gold_dim_product', count(*), NULL FROM current_products
UNION ALL SELECT 'gold_fact_order_items', count(*), sum(quantity)::BIGINT FROM described_facts
UNION ALL SELECT 'gold_monthly_product_sales', count(*), sum(total_units_sold)::BIGINT
          FROM gold_monthly_product_sales
