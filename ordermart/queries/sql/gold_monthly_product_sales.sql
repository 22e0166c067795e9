SELECT year(order_day)::INT AS year, month(order_day)::INT AS month, monthname(order_day) AS month_name,
       product_id, product_name, category, sum(quantity)::BIGINT AS total_units_sold,
       sum(line_amount)::DECIMAL(18, 2) AS total_revenue
FROM sold_facts
GROUP BY ALL
