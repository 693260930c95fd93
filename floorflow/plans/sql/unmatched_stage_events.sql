-- Starts without a later end and ends without an earlier start, per lot and stage.
SELECT x.event_id, x.lot_id, x.stage, x.status, x.event_ts,
       CASE WHEN x.status = 0 THEN 'start_without_end' ELSE 'end_without_start' END AS kind
FROM shop_events x
WHERE (x.status = 0 AND NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.status = 1 AND e.lot_id = x.lot_id
                                    AND e.stage = x.stage AND e.event_ts > x.event_ts))
   OR (x.status = 1 AND NOT EXISTS (SELECT 1 FROM shop_events s WHERE s.status = 0 AND s.lot_id = x.lot_id
                                    AND s.stage = x.stage AND s.event_ts < x.event_ts))
