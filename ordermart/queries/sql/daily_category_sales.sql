WITH all_days AS (
    SELECT category,
           unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM sold_facts)) AS day
    FROM (SELECT DISTINCT category FROM sold_facts))
SELECT d.category, day::DATE AS calendar_date, isodow(day) >= 6 AS is_weekend,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS revenue,
       sum(units) OVER (PARTITION BY d.category ORDER BY day ROWS 27 PRECEDING)::BIGINT AS units_28d
FROM all_days d
LEFT JOIN sold_facts s ON s.category IS NOT DISTINCT FROM d.category AND s.order_day = d.day
GROUP BY d.category, day
