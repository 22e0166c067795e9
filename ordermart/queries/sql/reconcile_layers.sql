WITH ends(feed, raw_rows, silver_rows) AS (VALUES
    ('order_events', (SELECT count(*) FROM order_events), (SELECT count(*) FROM silver_order_items)),
    ('customer_changes', (SELECT count(*) FROM customer_changes), (SELECT count(*) FROM silver_dim_customer_scd2)),
    ('product_changes', (SELECT count(*) FROM product_changes), (SELECT count(*) FROM silver_dim_product_scd2))),
pairs AS (SELECT feed, count(*) AS copies FROM valid_changes GROUP BY feed, business_id, sequence_time)
SELECT feed, raw_rows, (raw_rows - coalesce(sum(copies), 0))::BIGINT AS dropped_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS collapsed_rows, count(copies) - silver_rows AS consumed_rows,
       silver_rows
FROM ends LEFT JOIN pairs USING (feed)
GROUP BY feed, raw_rows, silver_rows
