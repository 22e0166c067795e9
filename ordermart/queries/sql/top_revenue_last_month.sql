SELECT product_id, product_name, total_revenue
FROM gold_monthly_product_sales
WHERE year = 2025 AND month = 10
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, product_id) = 1
