SELECT year(order_day)::INT AS year, quarter(order_day)::INT AS quarter, dayname(order_day) AS day_of_week,
       isodow(order_day) >= 6 AS is_weekend, count(DISTINCT order_day) AS selling_days,
       sum(quantity)::BIGINT AS units, sum(line_amount)::DECIMAL(18, 2) AS revenue,
       units / selling_days AS units_per_day
FROM sold_facts
GROUP BY 1, 2, 3, 4
