WITH rules(dataset, rule_name, severity) AS (VALUES
    ('order_events', 'valid_order_item_id', 'drop'),
    ('order_events', 'valid_product_id', 'drop'),
    ('order_events', 'valid_quantity', 'drop'),
    ('order_events', 'valid_item_status', 'drop'),
    ('order_events', 'has_event_time', 'warn'),
    ('customer_changes', 'valid_customer_id', 'drop'),
    ('customer_changes', 'valid_operation', 'drop'),
    ('customer_changes', 'has_change_time', 'warn'),
    ('product_changes', 'valid_product_id', 'drop'),
    ('product_changes', 'valid_list_price', 'drop'),
    ('product_changes', 'valid_operation', 'drop'),
    ('silver_orders', 'rollup_consistency', 'fail'),
    ('silver_orders', 'known_order_status', 'warn'),
    ('gold_monthly_product_sales', 'non_negative_units', 'fail')),
checks(dataset, rule_name, passed) AS (
    SELECT 'order_events', rule_name, passed FROM order_rule_checks
    UNION ALL
    SELECT 'customer_changes', unnest(['valid_customer_id', 'valid_operation', 'has_change_time']),
           unnest([customer_id IS NOT NULL, operation IN ('APPEND', 'UPDATE', 'DELETE'), change_time IS NOT NULL])
    FROM typed_customer_changes
    UNION ALL
    SELECT 'product_changes', unnest(['valid_product_id', 'valid_list_price', 'valid_operation']),
           unnest([product_id IS NOT NULL, list_price > 0, operation IN ('APPEND', 'UPDATE')])
    FROM typed_product_changes
    UNION ALL
    SELECT 'silver_orders', unnest(['rollup_consistency', 'known_order_status']),
           unnest([delivered_item_count <= item_count,
                   order_status IN ('Completed', 'Partially Returned', 'In Progress')])
    FROM silver_orders
    UNION ALL
    SELECT 'gold_monthly_product_sales', 'non_negative_units', total_units_sold >= 0
    FROM gold_monthly_product_sales)
SELECT r.*, count(c.dataset) FILTER (passed) AS passed_rows,
       count(c.dataset) FILTER (passed IS NOT TRUE) AS failed_rows
FROM rules r LEFT JOIN checks c ON c.dataset = r.dataset AND c.rule_name = r.rule_name
GROUP BY ALL
