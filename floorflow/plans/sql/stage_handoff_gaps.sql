-- Minutes from the last end of a route stage to the first start of the next one.
WITH f AS (
  SELECT e.lot_id, r.seq, r.stage, min(e.event_ts) FILTER (WHERE e.status = 0) AS first_start,
         max(e.event_ts) FILTER (WHERE e.status = 1) AS last_end
  FROM shop_events e JOIN route_stages r ON e.stage = r.stage WHERE e.status IN (0, 1) GROUP BY e.lot_id, r.seq, r.stage
)
SELECT c.lot_id, c.seq, c.stage, p.last_end AS prev_last_end, c.first_start,
       CAST(date_diff('minute', date_trunc('minute', p.last_end), date_trunc('minute', c.first_start)) AS BIGINT) AS gap_minutes
FROM f c JOIN f p ON c.lot_id = p.lot_id AND p.seq = c.seq - 1
WHERE p.last_end IS NOT NULL AND c.first_start IS NOT NULL
