-- Earliest cycle start and latest cycle end per lot.
SELECT lot_id,
       min(CASE WHEN stage_position = 0 AND status = 0 THEN event_ts END) AS cycle_start,
       max(CASE WHEN stage_position = 2 AND status = 1 THEN event_ts END) AS cycle_end
FROM shop_events GROUP BY lot_id
