-- Lots missing a cycle start, a cycle end or both.
SELECT lot_id, cycle_start IS NOT NULL AS has_start, cycle_end IS NOT NULL AS has_end, events, last_event_ts
FROM (
  SELECT lot_id,
         min(CASE WHEN stage_position = 0 AND status = 0 THEN event_ts END) AS cycle_start,
         max(CASE WHEN stage_position = 2 AND status = 1 THEN event_ts END) AS cycle_end,
         count(*) AS events, max(event_ts) AS last_event_ts
  FROM shop_events GROUP BY lot_id
) b
WHERE cycle_start IS NULL OR cycle_end IS NULL
