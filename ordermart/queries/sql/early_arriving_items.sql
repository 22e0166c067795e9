WITH first_landings AS (SELECT feed, business_id, min(landed_at) AS landed_at FROM valid_changes GROUP BY ALL),
wanted AS (
    SELECT landed_at, unnest(['customer_id', 'product_id']) AS dimension_key,
           unnest(['customer_changes', 'product_changes']) AS feed, unnest([customer_id, product_id]) AS id
    FROM silver_order_items JOIN first_landings f ON f.feed = 'order_events' AND business_id = order_item_id),
waits AS (
    SELECT dimension_key, w.landed_at, (epoch_us(k.landed_at) - epoch_us(w.landed_at)) / 3.6e9 AS hours
    FROM wanted w LEFT JOIN first_landings k ON k.feed = w.feed AND k.business_id = w.id
    WHERE id IS NOT NULL)
SELECT dimension_key, date_trunc('month', landed_at)::DATE AS landing_month, count(*) AS item_count,
       count(*) FILTER (hours > 0) AS early_items, count(*) FILTER (hours IS NULL) AS still_waiting,
       max(hours) FILTER (hours > 0) AS max_wait_hours
FROM waits
GROUP BY ALL
