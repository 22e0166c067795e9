SELECT i.order_item_id, i.order_id, o.order_status, o.customer_id AS order_customer_id,
       by_order.name AS order_customer_name, i.customer_id AS item_customer_id,
       by_item.name AS item_customer_name, o.customer_id IS NOT DISTINCT FROM i.customer_id AS paths_agree
FROM silver_order_items i
LEFT JOIN silver_orders o ON o.order_id = i.order_id
LEFT JOIN current_customers by_order ON by_order.customer_id = o.customer_id
LEFT JOIN current_customers by_item ON by_item.customer_id = i.customer_id
