SELECT * EXCLUDE (landed_at) FROM landed_customer_changes
