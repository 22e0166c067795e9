SELECT order_id, customer_id, min(order_date) AS order_date, count(*) AS item_count,
       count(*) FILTER (item_status = 'Delivered') AS delivered_item_count, max(event_time) AS updated_at,
       CASE WHEN delivered_item_count = item_count THEN 'Completed'
            WHEN bool_or(item_status = 'Returned') THEN 'Partially Returned'
            ELSE 'In Progress' END AS order_status
FROM silver_order_items
GROUP BY order_id, customer_id
