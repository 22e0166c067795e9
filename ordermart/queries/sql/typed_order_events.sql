SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
         THEN make_timestamp(epoch_us(try_cast(order_date AS TIMESTAMPTZ)))
         WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
         THEN try_cast(order_date AS TIMESTAMP) END AS order_date,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
         THEN make_timestamp(epoch_us(try_cast(event_time AS TIMESTAMPTZ)))
         WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
         THEN try_cast(event_time AS TIMESTAMP) END AS event_time)
FROM order_events
