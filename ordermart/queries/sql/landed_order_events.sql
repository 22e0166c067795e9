SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at)
FROM typed_order_events
WHERE order_item_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
  AND item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned')
