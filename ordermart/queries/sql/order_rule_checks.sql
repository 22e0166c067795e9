-- One row per raw order event and rule.
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_date,
       unnest(['valid_order_item_id', 'valid_product_id', 'valid_quantity', 'valid_item_status',
               'has_event_time']) AS rule_name,
       unnest(['drop', 'drop', 'drop', 'drop', 'warn']) AS severity,
       unnest([order_item_id IS NOT NULL, product_id IS NOT NULL, quantity > 0,
               item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned'),
               event_time IS NOT NULL]) AS passed
FROM typed_order_events
