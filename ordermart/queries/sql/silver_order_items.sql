SELECT *
FROM validate_order_events
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY event_time DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC, quantity DESC, order_date DESC NULLS LAST, item_status DESC) = 1
