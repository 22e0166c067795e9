SELECT s.order_item_id, s.event_time AS shipped_at, min(d.event_time) AS delivered_at,
       (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 AS transit_hours
FROM validate_order_events s
LEFT JOIN validate_order_events d
  ON d.order_item_id = s.order_item_id AND d.item_status = 'Delivered'
 AND d.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 168 HOURS
WHERE s.item_status = 'Shipped' AND s.event_time IS NOT NULL
GROUP BY 1, 2
