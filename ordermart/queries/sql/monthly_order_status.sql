SELECT date_trunc('month', order_date)::DATE AS order_month, order_status, count(*) AS order_count,
       sum(item_count)::BIGINT AS item_count, sum(delivered_item_count)::BIGINT AS delivered_item_count,
       order_count / sum(order_count) OVER (PARTITION BY order_month) AS order_share
FROM silver_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
