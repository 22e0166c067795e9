SELECT s.year, s.month, s.product_id, s.total_units_sold,
       coalesce(m.total_units_sold, 0) AS units_month_before, coalesce(y.total_units_sold, 0) AS units_year_before,
       (s.total_units_sold - m.total_units_sold) / m.total_units_sold AS growth,
       sum(s.total_revenue) OVER (PARTITION BY s.product_id, s.year ORDER BY s.month)::DECIMAL(18, 2)
           AS revenue_year_to_date
FROM gold_monthly_product_sales s
LEFT JOIN gold_monthly_product_sales m
  ON m.product_id = s.product_id AND m.year * 12 + m.month + 1 = s.year * 12 + s.month
LEFT JOIN gold_monthly_product_sales y ON y.product_id = s.product_id AND y.year + 1 = s.year AND y.month = s.month
