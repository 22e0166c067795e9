SELECT region, hours_to_deliver
FROM item_milestones
JOIN silver_order_items USING (order_item_id)
LEFT JOIN current_customers USING (customer_id)
WHERE hours_to_deliver >= 0
