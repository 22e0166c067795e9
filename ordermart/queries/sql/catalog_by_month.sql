SELECT instant::DATE AS snapshot_date, category, count(*) AS products, min(list_price) AS min_price,
       max(list_price) AS max_price, sum(list_price)::DOUBLE / count(*) AS mean_price
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH) months(instant)
JOIN silver_dim_product_scd2
  ON coalesce(__START_AT, '-infinity') <= instant AND coalesce(__END_AT, 'infinity') > instant
GROUP BY ALL
