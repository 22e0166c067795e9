SELECT * EXCLUDE (position) FROM top5_products_last_month WHERE position = 1
