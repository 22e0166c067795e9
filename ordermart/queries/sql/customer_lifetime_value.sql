SELECT customer_id, region, count(DISTINCT order_id) AS order_count, min(order_date)::DATE AS first_order_date,
       max(order_date)::DATE AS last_order_date, (DATE '2025-11-15' - last_order_date)::INT AS recency_days,
       coalesce(sum(quantity) FILTER (item_status = 'Delivered'), 0)::BIGINT AS units,
       coalesce(sum(quantity * list_price) FILTER (item_status = 'Delivered'), 0)::DECIMAL(18, 2) AS revenue
FROM current_customers
LEFT JOIN silver_order_items USING (customer_id)
LEFT JOIN current_products USING (product_id)
GROUP BY customer_id, region
