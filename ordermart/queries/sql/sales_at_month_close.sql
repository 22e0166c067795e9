WITH closes AS (
    SELECT DISTINCT order_item_id, date_trunc('month', order_date)::DATE AS order_month
    FROM landed_order_events),
known AS (
    SELECT e.*, order_month
    FROM closes JOIN landed_order_events e USING (order_item_id)
    WHERE landed_at < order_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id, order_month
        ORDER BY event_time DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST,
                 product_id DESC, quantity DESC, order_date DESC NULLS LAST, item_status DESC) = 1),
terms AS (
    SELECT order_month, product_id, quantity AS at_close, 0 AS at_end
    FROM known
    WHERE item_status = 'Delivered' AND date_trunc('month', order_date) = order_month
    UNION ALL
    SELECT date_trunc('month', order_date)::DATE, product_id, 0, quantity
    FROM silver_order_items
    WHERE item_status = 'Delivered' AND order_date IS NOT NULL)
SELECT order_month, product_id, sum(at_close)::BIGINT AS units_at_close, sum(at_end)::BIGINT AS final_units,
       final_units - units_at_close AS revision
FROM terms
GROUP BY order_month, product_id
