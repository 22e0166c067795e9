-- The valid rows of all feeds in one shape. content stands for the whole row without landed_at.
SELECT 'order_events' AS feed, order_item_id AS business_id, event_time AS sequence_time, landed_at,
       json_array(order_id, customer_id, product_id, quantity, order_date, item_status) AS content
FROM landed_order_events
UNION ALL
SELECT 'customer_changes', customer_id, change_time, landed_at, json_array(name, email, region, operation)
FROM landed_customer_changes
UNION ALL
SELECT 'product_changes', product_id, change_time, landed_at,
       json_array(product_name, category, list_price, operation)
FROM landed_product_changes
