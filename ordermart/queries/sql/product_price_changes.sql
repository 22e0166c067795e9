WITH changed AS (
    SELECT product_id, __START_AT AS changed_at,
           lag(list_price) OVER (PARTITION BY product_id ORDER BY __START_AT NULLS FIRST) AS old_price,
           list_price AS new_price
    FROM silver_dim_product_scd2
    QUALIFY old_price <> new_price)
SELECT *, (new_price - old_price)::DOUBLE / old_price::DOUBLE AS change_ratio,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS held_until
FROM changed
