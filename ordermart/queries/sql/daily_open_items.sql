WITH days AS (
    SELECT day, unnest(['Placed', 'Packed', 'Shipped']) AS item_status
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-11-14', INTERVAL 1 DAY) series(day))
SELECT day::DATE AS calendar_date, d.item_status, count(h.quantity) AS open_items,
       coalesce(sum(h.quantity), 0)::BIGINT AS open_units
FROM days d
LEFT JOIN item_status_history h
  ON h.item_status = d.item_status
 AND coalesce(__START_AT, '-infinity') < day + INTERVAL 1 DAY
 AND coalesce(__END_AT, 'infinity') >= day + INTERVAL 1 DAY
GROUP BY ALL
