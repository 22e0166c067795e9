SELECT a.item_status AS from_status, b.item_status AS to_status, count(*) AS step_count,
       avg(epoch_us(b.__START_AT) - epoch_us(a.__START_AT)) / 3.6e9 AS mean_hours,
       list_position(['Placed', 'Packed', 'Shipped', 'Delivered', 'Returned'], to_status)
           < list_position(['Placed', 'Packed', 'Shipped', 'Delivered', 'Returned'], from_status) AS is_backward
FROM item_status_history a
JOIN item_status_history b ON b.order_item_id = a.order_item_id AND b.__START_AT = a.__END_AT
WHERE a.__START_AT IS NOT NULL
GROUP BY 1, 2
