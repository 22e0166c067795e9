WITH arrivals AS (
    SELECT *, (epoch_us(landed_at) - epoch_us(sequence_time)) / 3.6e9 AS delay,
           max(sequence_time) OVER (
               PARTITION BY feed, business_id ORDER BY landed_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_landed
    FROM valid_changes)
SELECT feed, date_trunc('month', landed_at)::DATE AS landing_month, count(*) AS valid_rows,
       count(*) FILTER (sequence_time IS NULL) AS untimed_rows, count(*) FILTER (delay > 24) AS late_rows,
       count(*) FILTER (newest_landed > sequence_time) AS out_of_order_rows, max(delay) AS max_delay_hours
FROM arrivals
GROUP BY ALL
