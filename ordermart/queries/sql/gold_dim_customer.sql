-- DuckDB has no xxhash64 of its own; the connection has to supply it.
SELECT xxhash64(customer_id) AS customer_key, * FROM current_customers
