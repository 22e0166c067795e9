SELECT * REPLACE (
    CASE WHEN regexp_full_match(change_time, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
         THEN make_timestamp(epoch_us(try_cast(change_time AS TIMESTAMPTZ)))
         WHEN regexp_full_match(change_time, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
         THEN try_cast(change_time AS TIMESTAMP) END AS change_time)
FROM customer_changes
