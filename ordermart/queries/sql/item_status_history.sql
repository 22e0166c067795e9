WITH kept AS (
    SELECT *
    FROM validate_order_events
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id, event_time
        ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC, quantity DESC,
                 order_date DESC NULLS LAST, item_status DESC) = 1)
SELECT order_item_id, order_id, customer_id, product_id, quantity, order_date, item_status,
       event_time AS __START_AT,
       lead(event_time) OVER (PARTITION BY order_item_id ORDER BY event_time NULLS FIRST) AS __END_AT
FROM kept
