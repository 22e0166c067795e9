SELECT customer_id, name, email, region FROM silver_dim_customer_scd2 WHERE __END_AT IS NULL
