-- Truncated mean pair minutes per stage and hour of the start, by brute-force pairing.
SELECT s.stage, s.event_year, s.event_month, s.event_date, s.event_hour,
       CAST(trunc(sum(date_diff('minute', date_trunc('minute', s.event_ts), date_trunc('minute', e.event_ts)))::DOUBLE / count(*)) AS BIGINT) AS avg_minutes
FROM shop_events s JOIN shop_events e
  ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
WHERE s.status = 0 AND e.status = 1
GROUP BY s.stage, s.event_year, s.event_month, s.event_date, s.event_hour
