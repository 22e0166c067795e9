SELECT product_id, product_name, category, list_price, __START_AT, __END_AT
FROM silver_dim_product_scd2
WHERE coalesce(__START_AT <= TIMESTAMP '2025-01-01', true) AND coalesce(__END_AT > TIMESTAMP '2025-01-01', true)
