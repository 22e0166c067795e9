SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at)
FROM typed_product_changes
WHERE product_id IS NOT NULL AND list_price > 0 AND operation IN ('APPEND', 'UPDATE')
