WITH lines AS (
    SELECT doc ->> 'customer_id' AS customer_id, doc ->> 'name' AS name, doc ->> 'email' AS email,
           doc ->> 'region' AS region, doc ->> 'address' AS address, instants[3] AS change_time,
           doc ->> 'operation' AS operation
    FROM timed_objects
    WHERE feed = 'customer_changes'),
kept AS (
    SELECT *
    FROM lines
    WHERE customer_id IS NOT NULL AND operation IN ('APPEND', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, change_time
        ORDER BY operation = 'DELETE' DESC, name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
                 address DESC NULLS LAST) = 1)
SELECT * EXCLUDE (operation), change_time AS __START_AT,
       lead(change_time) OVER (PARTITION BY customer_id ORDER BY change_time NULLS FIRST) AS __END_AT
FROM kept
QUALIFY operation <> 'DELETE'
