SELECT doc ->> 'customer_id' AS customer_id, doc ->> 'name' AS name, doc ->> 'email' AS email,
       doc ->> 'region' AS region, doc ->> 'operation' AS operation, doc ->> 'change_time' AS change_time,
       CASE WHEN doc IS NULL THEN line_text END AS _corrupt_record
FROM landed_objects
WHERE feed = 'customer_changes'
