WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM silver_dim_customer_scd2),
spokes AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY email) AS other
    FROM addresses
    WHERE email <> ''),
links AS (SELECT one, other FROM spokes UNION SELECT other, one FROM spokes),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY 1
