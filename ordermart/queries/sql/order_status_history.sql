WITH states AS (
    SELECT order_id, customer_id, item_status, coalesce(__START_AT, '-infinity') AS since,
           coalesce(__END_AT, 'infinity') AS until
    FROM item_status_history),
moments AS (SELECT DISTINCT order_id, customer_id, unnest([since, until]) AS moment FROM states),
statuses AS (
    SELECT m.order_id, m.customer_id, moment,
           CASE WHEN bool_and(item_status = 'Delivered') THEN 'Completed'
                WHEN bool_or(item_status = 'Returned') THEN 'Partially Returned'
                WHEN count(item_status) > 0 THEN 'In Progress' END AS order_status
    FROM moments m
    LEFT JOIN states s
      ON s.order_id IS NOT DISTINCT FROM m.order_id AND s.customer_id IS NOT DISTINCT FROM m.customer_id
     AND since <= moment AND moment < until
    WHERE moment < 'infinity'
    GROUP BY 1, 2, 3),
changes AS (
    SELECT *
    FROM statuses
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id, customer_id ORDER BY moment))
SELECT order_id, customer_id, order_status, nullif(moment, '-infinity') AS __START_AT,
       lead(moment) OVER (PARTITION BY order_id, customer_id ORDER BY moment) AS __END_AT
FROM changes
QUALIFY order_status IS NOT NULL
