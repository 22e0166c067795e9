SELECT doc ->> 'order_id' AS order_id, doc ->> 'order_item_id' AS order_item_id,
       doc ->> 'customer_id' AS customer_id, doc ->> 'product_id' AS product_id,
       CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'quantity' AS BIGINT) END AS quantity,
       doc ->> 'order_date' AS order_date, doc ->> 'item_status' AS item_status,
       doc ->> 'event_time' AS event_time,
       CASE WHEN doc IS NULL OR (quantity IS NULL AND (doc ->> 'quantity') IS NOT NULL)
            THEN line_text END AS _corrupt_record
FROM landed_objects
WHERE feed = 'order_events'
