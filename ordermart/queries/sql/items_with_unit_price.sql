WITH lines AS (
    SELECT doc ->> 'order_id' AS order_id, doc ->> 'order_item_id' AS order_item_id,
           doc ->> 'customer_id' AS customer_id, doc ->> 'product_id' AS product_id,
           CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'quantity' AS BIGINT) END AS quantity,
           instants[1] AS order_date, doc ->> 'item_status' AS item_status, instants[2] AS event_time,
           CASE WHEN json_type(doc, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> 'unit_price' AS DOUBLE) END AS unit_price
    FROM timed_objects
    WHERE feed = 'order_events')
SELECT *
FROM lines
WHERE order_item_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
  AND item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned')
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY event_time DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC,
             quantity DESC, order_date DESC NULLS LAST, item_status DESC, unit_price DESC NULLS LAST) = 1
