WITH arrivals(feed, landed_at, is_raw) AS (
    SELECT 'order_events', make_timestamp(epoch_us(landed_at)), true FROM order_events
    UNION ALL SELECT 'customer_changes', make_timestamp(epoch_us(landed_at)), true FROM customer_changes
    UNION ALL SELECT 'product_changes', make_timestamp(epoch_us(landed_at)), true FROM product_changes
    UNION ALL SELECT feed, landed_at, false FROM valid_changes),
waves AS (
    SELECT *, 1 + (landed_at >= TIMESTAMP '2025-01-01')::INT + (landed_at >= TIMESTAMP '2025-07-01')::INT AS run_no
    FROM arrivals),
runs AS (
    SELECT run_no, unnest(['order_events', 'customer_changes', 'product_changes']) AS feed
    FROM unnest([1, 2, 3, 4]) numbers(run_no))
SELECT run_no, feed, count(*) FILTER (is_raw) AS rows_added,
       sum(rows_added) OVER (PARTITION BY feed ORDER BY run_no)::BIGINT AS rows_total,
       count(*) FILTER (NOT is_raw) AS valid_rows_read
FROM runs LEFT JOIN waves USING (run_no, feed)
GROUP BY run_no, feed
