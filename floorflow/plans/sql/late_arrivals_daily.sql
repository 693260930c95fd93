-- Per arrival day: received, late and worst lateness in minutes.
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS events,
       count(*) FILTER (WHERE event_date < CAST(received_at AS DATE)) AS late_events,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_ts)) / 60000000.0) AS BIGINT) AS max_late_minutes
FROM shop_events GROUP BY CAST(received_at AS DATE)
