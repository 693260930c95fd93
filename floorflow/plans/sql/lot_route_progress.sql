-- Per lot: route stages finished, furthest finished stage, last event time, cycle complete.
WITH fin AS (
  SELECT e.lot_id, count(DISTINCT r.seq) AS stages_finished, max(r.seq) AS last_finished_seq
  FROM shop_events e JOIN route_stages r ON e.stage = r.stage WHERE e.status = 1 GROUP BY e.lot_id
),
lots AS (
  SELECT lot_id, max(event_ts) AS last_event_ts,
         bool_or(stage_position = 0 AND status = 0) AND bool_or(stage_position = 2 AND status = 1) AS cycle_complete
  FROM shop_events GROUP BY lot_id
)
SELECT l.lot_id, COALESCE(f.stages_finished, 0) AS stages_finished, f.last_finished_seq,
       (SELECT stage FROM route_stages r WHERE r.seq = f.last_finished_seq) AS last_finished_stage,
       l.last_event_ts, l.cycle_complete
FROM lots l LEFT JOIN fin f ON l.lot_id = f.lot_id
