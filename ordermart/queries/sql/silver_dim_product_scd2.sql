WITH kept AS (
    SELECT *
    FROM validate_product_changes
    QUALIFY row_number() OVER (
        PARTITION BY product_id, change_time
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, list_price DESC) = 1)
SELECT product_id, product_name, category, list_price, change_time, change_time AS __START_AT,
       lead(change_time) OVER (PARTITION BY product_id ORDER BY change_time NULLS FIRST) AS __END_AT
FROM kept
