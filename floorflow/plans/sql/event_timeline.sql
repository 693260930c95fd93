-- The whole log with each row's position in (lot, time, stage, id) order; byte order of UTF-8 equals code-point order.
SELECT row_number() OVER (ORDER BY lot_id COLLATE "C", event_ts, stage COLLATE "C", event_id COLLATE "C") AS row_no,
       event_id, origin, process, channel, stage, lot_id, status, worker_id, worker_name, item_qty, stage_position,
       event_ts, event_date, event_hour, event_month, event_year, received_at
FROM shop_events
