WITH later AS (
    SELECT *
    FROM silver_dim_customer_scd2
    WHERE coalesce(__START_AT <= TIMESTAMP '2025-07-01', true)
      AND coalesce(__END_AT > TIMESTAMP '2025-07-01', true)),
changes AS (
    SELECT customer_id, name, email, region, 'APPEND' AS operation
    FROM later ANTI JOIN customers_as_of USING (customer_id)
    UNION ALL
    SELECT customer_id, name, email, region, 'DELETE'
    FROM customers_as_of ANTI JOIN later USING (customer_id)
    UNION ALL
    SELECT customer_id, n.name, n.email, n.region, 'UPDATE'
    FROM later n JOIN customers_as_of o USING (customer_id)
    WHERE n.name IS DISTINCT FROM o.name OR n.email IS DISTINCT FROM o.email
       OR n.region IS DISTINCT FROM o.region)
SELECT *, TIMESTAMP '2025-07-01' AS change_time FROM changes
