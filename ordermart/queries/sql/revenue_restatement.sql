SELECT date_trunc('month', order_date)::DATE AS order_month, sum(quantity)::BIGINT AS units,
       sum(line_amount)::DECIMAL(18, 2) AS revenue_then,
       sum(quantity * p.list_price)::DECIMAL(18, 2) AS revenue_now,
       (revenue_now - revenue_then)::DECIMAL(18, 2) AS restatement,
       count(*) FILTER (p.list_price <> i.list_price) AS repriced_items
FROM items_point_in_time i JOIN current_products p USING (product_id)
WHERE item_status = 'Delivered' AND product_found
GROUP BY 1
