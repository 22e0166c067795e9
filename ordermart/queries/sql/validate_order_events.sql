SELECT * EXCLUDE (landed_at) FROM landed_order_events
