-- The fact table with its dimensions' columns in place of their surrogate keys.
SELECT i.order_item_id, i.order_id, c.customer_id, c.region, p.*, i.order_date::DATE AS order_day, i.quantity,
       (i.quantity * p.list_price)::DECIMAL(18, 2) AS line_amount, i.item_status, o.order_status
FROM silver_order_items i
LEFT JOIN silver_orders o ON o.order_id = i.order_id
LEFT JOIN current_customers c ON c.customer_id = i.customer_id
LEFT JOIN current_products p ON p.product_id = i.product_id
