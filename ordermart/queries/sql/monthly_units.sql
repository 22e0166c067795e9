SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, count(*) AS item_count,
       sum(quantity)::BIGINT AS units
FROM silver_order_items
WHERE item_status = 'Delivered' AND order_date IS NOT NULL
GROUP BY ALL
