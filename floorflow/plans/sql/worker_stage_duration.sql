-- Average stage time per worker of the start, stage and start date.
SELECT s.worker_id, s.stage, s.event_date, count(*) AS pairs,
       CAST(trunc(sum(date_diff('minute', date_trunc('minute', s.event_ts), date_trunc('minute', e.event_ts)))::DOUBLE / count(*)) AS BIGINT) AS avg_minutes
FROM shop_events s JOIN shop_events e ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
WHERE s.status = 0 AND e.status = 1
GROUP BY s.worker_id, s.stage, s.event_date
