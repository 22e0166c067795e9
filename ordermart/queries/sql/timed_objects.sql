-- The landed objects with their order_date, event_time and change_time parsed, in that order, as instants.
SELECT feed, doc,
       [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
             THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ)))
             WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
             THEN try_cast(text AS TIMESTAMP) END
        FOR text IN json_extract_string(doc, ['order_date', 'event_time', 'change_time'])] AS instants
FROM landed_objects
