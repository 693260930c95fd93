-- Items finished per worker, stage and hour.
SELECT worker_id, stage, event_date, event_hour, count(*) AS ends, CAST(sum(item_qty) AS BIGINT) AS total_items
FROM shop_events WHERE status = 1 GROUP BY worker_id, stage, event_date, event_hour
