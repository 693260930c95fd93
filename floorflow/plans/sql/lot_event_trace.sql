-- One lot's history, spelling variants of its id included.
SELECT row_number() OVER (ORDER BY e.event_ts, e.stage COLLATE "C", e.event_id COLLATE "C") AS row_no, r.seq AS route_seq,
       e.event_id, e.origin, e.process, e.channel, e.stage, e.lot_id, e.status, e.worker_id, e.worker_name, e.item_qty,
       e.stage_position, e.event_ts, e.event_date, e.event_hour, e.event_month, e.event_year, e.received_at
FROM shop_events e LEFT JOIN route_stages r ON e.stage = r.stage
WHERE upper(rtrim(e.lot_id, ' ')) = upper(rtrim('10000000', ' '))
