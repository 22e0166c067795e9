SELECT date_trunc('hour', event_time) AS hour_start, item_status, count(*) AS event_count
FROM (SELECT DISTINCT order_item_id, item_status, event_time FROM validate_order_events)
WHERE event_time IS NOT NULL
GROUP BY ALL
