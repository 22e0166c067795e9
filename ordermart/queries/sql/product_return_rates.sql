WITH units AS (
    SELECT product_id, category,
           coalesce(sum(quantity) FILTER (item_status = 'Delivered'), 0)::BIGINT AS delivered_units,
           coalesce(sum(quantity) FILTER (item_status = 'Returned'), 0)::BIGINT AS returned_units
    FROM silver_order_items JOIN current_products USING (product_id)
    WHERE item_status IN ('Delivered', 'Returned')
    GROUP BY ALL)
SELECT *, returned_units / (delivered_units + returned_units) AS return_rate,
       sum(returned_units) OVER w / sum(delivered_units + returned_units) OVER w AS category_return_rate
FROM units
WINDOW w AS (PARTITION BY category)
