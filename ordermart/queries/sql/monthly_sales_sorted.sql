SELECT row_number() OVER (ORDER BY year DESC, month DESC, total_units_sold DESC, product_id) AS position, *
FROM gold_monthly_product_sales
