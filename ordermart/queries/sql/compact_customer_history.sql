WITH marked AS (
    SELECT *, coalesce(lag(__END_AT) OVER w = __START_AT, false)
              AND lag(name) OVER w IS NOT DISTINCT FROM name
              AND lag(email) OVER w IS NOT DISTINCT FROM email
              AND lag(region) OVER w IS NOT DISTINCT FROM region AS continues
    FROM silver_dim_customer_scd2
    WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT NULLS FIRST)),
numbered AS (
    SELECT *, count_if(NOT continues) OVER w AS run, row_number() OVER w AS version_no
    FROM marked
    WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT NULLS FIRST))
SELECT customer_id, name, email, region, first(__START_AT ORDER BY version_no) AS __START_AT,
       last(__END_AT ORDER BY version_no) AS __END_AT, count(*) AS versions
FROM numbered
GROUP BY customer_id, name, email, region, run
