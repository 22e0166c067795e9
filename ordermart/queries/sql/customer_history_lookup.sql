SELECT row_number() OVER (ORDER BY __START_AT NULLS FIRST)::INT AS version_no, *
FROM silver_dim_customer_scd2
WHERE customer_id = (
    SELECT customer_id FROM silver_dim_customer_scd2 GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1)
