SELECT order_month, product_id, units AS estimated_units,
       sum(units) OVER (PARTITION BY order_month)::BIGINT AS month_units
FROM monthly_units
QUALIFY 100 * units >= month_units
