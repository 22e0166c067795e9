SELECT product_id, product_name, category, list_price FROM silver_dim_product_scd2 WHERE __END_AT IS NULL
