WITH declared(feed, names) AS (VALUES
    ('order_events', ['order_id', 'order_item_id', 'customer_id', 'product_id', 'quantity', 'order_date',
                      'item_status', 'event_time']),
    ('customer_changes', ['customer_id', 'name', 'email', 'region', 'operation', 'change_time']),
    ('product_changes', ['product_id', 'product_name', 'category', 'list_price', 'operation', 'change_time'])),
totals AS (
    SELECT feed, entry.key AS field_name, sum(try_cast(entry.value AS DOUBLE)) AS total,
           count(*) FILTER (entry.value::VARCHAR = 'true') AS trues
    FROM landed_objects, json_each(doc) entry
    GROUP BY 1, 2)
SELECT feed, field_name, data_type, filled_lines AS filled_rows,
       CASE WHEN data_type IN ('bigint', 'double') THEN total END AS number_sum,
       CASE WHEN data_type = 'boolean' THEN trues END AS true_rows
FROM feed_schemas JOIN totals USING (feed, field_name) JOIN declared USING (feed)
WHERE NOT list_contains(names, field_name)
