SELECT * EXCLUDE (landed_at) FROM landed_product_changes
