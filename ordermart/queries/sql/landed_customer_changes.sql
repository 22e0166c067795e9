SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at)
FROM typed_customer_changes
WHERE customer_id IS NOT NULL AND operation IN ('APPEND', 'UPDATE', 'DELETE')
