WITH rules(dataset, names, severities) AS (VALUES
    ('order_events',
     ['valid_order_item_id', 'valid_product_id', 'valid_quantity', 'valid_item_status', 'has_event_time'],
     ['drop', 'drop', 'drop', 'drop', 'warn']),
    ('customer_changes', ['valid_customer_id', 'valid_operation', 'has_change_time'], ['drop', 'drop', 'warn']),
    ('product_changes', ['valid_product_id', 'valid_list_price', 'valid_operation'], ['drop', 'drop', 'drop'])),
checks(dataset, landed_at, passed) AS (
    SELECT 'order_events', landed_at,
           [order_item_id IS NOT NULL, product_id IS NOT NULL, quantity > 0,
            item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned'), event_time IS NOT NULL]
    FROM typed_order_events
    UNION ALL
    SELECT 'customer_changes', landed_at,
           [customer_id IS NOT NULL, operation IN ('APPEND', 'UPDATE', 'DELETE'), change_time IS NOT NULL]
    FROM typed_customer_changes
    UNION ALL
    SELECT 'product_changes', landed_at, [product_id IS NOT NULL, list_price > 0, operation IN ('APPEND', 'UPDATE')]
    FROM typed_product_changes
    -- Each valid row once more, without checks.
    UNION ALL SELECT feed, landed_at, NULL FROM valid_changes),
waves AS (
    SELECT *, make_timestamp(epoch_us(landed_at)) AS landed,
           1 + (landed >= TIMESTAMP '2025-01-01')::INT + (landed >= TIMESTAMP '2025-07-01')::INT AS run_no
    FROM checks),
runs AS (
    SELECT run_no, dataset, unnest(names) AS rule_name, unnest(severities) AS severity,
           generate_subscripts(names, 1) AS place
    FROM rules, unnest([1, 2, 3]) numbers(run_no))
SELECT run_no, dataset, rule_name, severity, count(passed) FILTER (passed[place]) AS passed_rows,
       count(passed) - passed_rows AS failed_rows, count(landed) - count(passed) AS kept_rows
FROM runs LEFT JOIN waves USING (run_no, dataset)
GROUP BY run_no, dataset, rule_name, severity
