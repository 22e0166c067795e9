SELECT category, order_month, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM silver_order_items)
JOIN current_products USING (product_id)
WHERE item_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY category, ROLLUP (order_month)
