SELECT sizes.*, best.*
FROM (SELECT (SELECT count(*) FROM silver_order_items) AS item_rows,
             (SELECT count(*) FROM silver_orders) AS order_rows,
             (SELECT count(*) FROM silver_dim_customer_scd2) AS customer_versions,
             (SELECT count(*) FROM silver_dim_product_scd2) AS product_versions,
             (SELECT count(*) FROM described_facts) AS fact_rows) sizes
LEFT JOIN top_product_last_month best ON true
