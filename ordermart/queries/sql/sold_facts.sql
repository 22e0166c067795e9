SELECT *
FROM described_facts
WHERE item_status = 'Delivered' AND product_id IS NOT NULL AND year(order_day) BETWEEN 2020 AND 2029
