SELECT row_number() OVER (ORDER BY total_units_sold DESC, product_id)::INT AS position,
       product_id, product_name, category, total_units_sold
FROM gold_monthly_product_sales
WHERE year = 2025 AND month = 10
QUALIFY position <= 5
