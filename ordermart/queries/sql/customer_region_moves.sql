SELECT date_trunc('month', n.__START_AT)::DATE AS move_month, o.region AS from_region, n.region AS to_region,
       count(*) AS moves, count(DISTINCT n.customer_id) AS customers
FROM silver_dim_customer_scd2 n
JOIN silver_dim_customer_scd2 o ON o.customer_id = n.customer_id AND o.__END_AT = n.__START_AT
WHERE o.region IS DISTINCT FROM n.region
GROUP BY ALL
