SELECT product_id, row_number() OVER w AS position, revenue,
       (sum(revenue) OVER w)::DECIMAL(18, 2) AS running_revenue,
       running_revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS running_share
FROM (SELECT product_id, sum(total_revenue)::DECIMAL(18, 2) AS revenue FROM gold_monthly_product_sales GROUP BY 1)
WINDOW w AS (ORDER BY revenue DESC, product_id)
