SELECT customer_id, name, email, region, __START_AT, __END_AT
FROM silver_dim_customer_scd2
WHERE coalesce(__START_AT <= TIMESTAMP '2025-01-01', true) AND coalesce(__END_AT > TIMESTAMP '2025-01-01', true)
