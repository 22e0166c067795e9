SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
       concat_ws(',',
           CASE WHEN order_item_id IS NULL THEN 'valid_order_item_id' END,
           CASE WHEN product_id IS NULL THEN 'valid_product_id' END,
           CASE WHEN coalesce(quantity, 0) <= 0 THEN 'valid_quantity' END,
           CASE WHEN coalesce(item_status, '') NOT IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned')
                THEN 'valid_item_status' END) AS failed_rules
FROM order_events
WHERE failed_rules <> ''
