SELECT product_id, product_name, category, sum(quantity)::BIGINT AS total_units_sold,
       sum(line_amount)::DECIMAL(18, 2) AS total_revenue
FROM items_point_in_time
WHERE item_status = 'Delivered' AND product_found AND year(order_date) = 2025 AND quarter(order_date) = 3
GROUP BY ALL
ORDER BY total_units_sold DESC, product_id, category NULLS FIRST, product_name NULLS FIRST
LIMIT 1
