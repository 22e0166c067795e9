SELECT * REPLACE (strftime(order_date, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS order_date,
                  strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_time)
FROM validate_order_events
