-- Lots where a route stage first started before the preceding route stage.
WITH f AS (
  SELECT e.lot_id, r.seq, r.stage, min(e.event_ts) AS first_start
  FROM shop_events e JOIN route_stages r ON e.stage = r.stage WHERE e.status = 0 GROUP BY e.lot_id, r.seq, r.stage
)
SELECT c.lot_id, c.seq, c.stage, c.first_start, p.stage AS prev_stage, p.first_start AS prev_first_start
FROM f c JOIN f p ON c.lot_id = p.lot_id AND p.seq = c.seq - 1
WHERE c.first_start < p.first_start
