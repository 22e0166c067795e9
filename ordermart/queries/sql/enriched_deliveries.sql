SELECT order_item_id, customer_id, product_id, quantity, event_time, region, category, list_price,
       (quantity * list_price)::DECIMAL(18, 2) AS line_amount
FROM validate_order_events
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
WHERE item_status = 'Delivered'
