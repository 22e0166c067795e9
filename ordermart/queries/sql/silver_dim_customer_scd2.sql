WITH kept AS (
    SELECT *
    FROM validate_customer_changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, change_time
        ORDER BY operation = 'DELETE' DESC, name DESC NULLS LAST, email DESC NULLS LAST,
                 region DESC NULLS LAST) = 1)
SELECT customer_id, name, email, region, change_time, change_time AS __START_AT,
       lead(change_time) OVER (PARTITION BY customer_id ORDER BY change_time NULLS FIRST) AS __END_AT
FROM kept
QUALIFY operation <> 'DELETE'
