-- DuckDB has no xxhash64 of its own; the connection has to supply it.
SELECT order_item_id, order_id, xxhash64(customer_id) AS customer_key, xxhash64(product_id) AS product_key,
       strftime(order_day, '%Y%m%d')::INT AS order_date_key, quantity, list_price, line_amount, item_status,
       order_status
FROM described_facts
