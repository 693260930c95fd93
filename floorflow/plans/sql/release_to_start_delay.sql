-- Minutes from release to first cycle start per lot order.
SELECT o.lot_id, o.release_ts, s.first_start,
       CAST(date_diff('minute', date_trunc('minute', o.release_ts), date_trunc('minute', s.first_start)) AS BIGINT) AS delay_minutes
FROM lot_orders o
JOIN (SELECT lot_id, min(event_ts) AS first_start FROM shop_events
      WHERE stage_position = 0 AND status = 0 GROUP BY lot_id) s ON o.lot_id = s.lot_id
WHERE o.release_ts IS NOT NULL
