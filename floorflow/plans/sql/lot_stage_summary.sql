-- Per lot and stage: counts, first start, last end, pairs and items ended.
WITH p AS (
  SELECT s.lot_id, s.stage, count(*) AS pairs
  FROM shop_events s JOIN shop_events e ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
  WHERE s.status = 0 AND e.status = 1 GROUP BY s.lot_id, s.stage
)
SELECT g.lot_id, g.stage, starts, ends, restarts, first_start, last_end, COALESCE(p.pairs, 0) AS pairs, items_ended
FROM (
  SELECT lot_id, stage,
         count(*) FILTER (WHERE status = 0) AS starts, count(*) FILTER (WHERE status = 1) AS ends,
         count(*) FILTER (WHERE status = 2) AS restarts,
         min(event_ts) FILTER (WHERE status = 0) AS first_start, max(event_ts) FILTER (WHERE status = 1) AS last_end,
         CAST(COALESCE(sum(item_qty) FILTER (WHERE status = 1), 0) AS BIGINT) AS items_ended
  FROM shop_events GROUP BY lot_id, stage
) g LEFT JOIN p ON g.lot_id = p.lot_id AND g.stage = p.stage
