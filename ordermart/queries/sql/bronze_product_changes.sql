SELECT doc ->> 'product_id' AS product_id, doc ->> 'product_name' AS product_name,
       doc ->> 'category' AS category,
       CASE WHEN json_type(doc, 'list_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'list_price' AS DECIMAL(10, 2)) END AS list_price,
       doc ->> 'operation' AS operation, doc ->> 'change_time' AS change_time,
       CASE WHEN doc IS NULL OR (list_price IS NULL AND (doc ->> 'list_price') IS NOT NULL)
            THEN line_text END AS _corrupt_record
FROM landed_objects
WHERE feed = 'product_changes'
