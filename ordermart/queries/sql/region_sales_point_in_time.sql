SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, region, count(*) AS item_count,
       sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (line_amount IS NULL) AS unpriced_items
FROM items_point_in_time
WHERE item_status = 'Delivered' AND order_date IS NOT NULL
GROUP BY ALL
