SELECT * EXCLUDE (position) FROM monthly_sales_sorted WHERE position = 1
