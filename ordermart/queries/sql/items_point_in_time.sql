SELECT i.order_item_id, i.order_id, i.customer_id, i.product_id, i.quantity, i.order_date, i.item_status,
       c.customer_id IS NOT NULL AS customer_found, c.region,
       p.product_id IS NOT NULL AS product_found, p.product_name, p.category, p.list_price,
       (i.quantity * p.list_price)::DECIMAL(18, 2) AS line_amount
FROM silver_order_items i
LEFT JOIN silver_dim_customer_scd2 c
  ON c.customer_id = i.customer_id
 AND coalesce(c.__START_AT, '-infinity') <= i.order_date AND coalesce(c.__END_AT, 'infinity') > i.order_date
LEFT JOIN silver_dim_product_scd2 p
  ON p.product_id = i.product_id
 AND coalesce(p.__START_AT, '-infinity') <= i.order_date AND coalesce(p.__END_AT, 'infinity') > i.order_date
