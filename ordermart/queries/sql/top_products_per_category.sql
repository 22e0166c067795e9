SELECT year, month, category, row_number() OVER (w ORDER BY total_units_sold DESC, product_id)::INT AS position,
       product_id, product_name, total_units_sold, total_units_sold / sum(total_units_sold) OVER w AS unit_share
FROM gold_monthly_product_sales
WINDOW w AS (PARTITION BY year, month, category)
QUALIFY position <= 3
