SELECT order_item_id, i.item_status,
       min(e.event_time) FILTER (e.item_status = 'Placed') AS placed_at,
       min(e.event_time) FILTER (e.item_status = 'Packed') AS packed_at,
       min(e.event_time) FILTER (e.item_status = 'Shipped') AS shipped_at,
       min(e.event_time) FILTER (e.item_status = 'Delivered') AS delivered_at,
       min(e.event_time) FILTER (e.item_status = 'Returned') AS returned_at,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_deliver
FROM validate_order_events e JOIN silver_order_items i USING (order_item_id)
GROUP BY order_item_id, i.item_status
