-- Per worker and day: events, lots, first and last event, items finished.
SELECT worker_id, event_date, count(*) AS events, count(DISTINCT lot_id) AS lots, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, CAST(COALESCE(sum(item_qty) FILTER (WHERE status = 1), 0) AS BIGINT) AS items_ended
FROM shop_events GROUP BY worker_id, event_date
