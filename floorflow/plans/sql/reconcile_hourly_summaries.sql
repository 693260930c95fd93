-- Stored hours that are missing, stale or without events.
WITH pairs AS (
  SELECT s.stage, s.event_year, s.event_month, s.event_date, s.event_hour,
         date_diff('minute', date_trunc('minute', s.event_ts), date_trunc('minute', e.event_ts)) AS minutes
  FROM shop_events s JOIN shop_events e ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
  WHERE s.status = 0 AND e.status = 1
), rows_ AS (
  SELECT 'throughput' AS summary, stage, event_year, event_month, event_date, event_hour, 'fresh' AS side, CAST(sum(item_qty) AS BIGINT) AS v
  FROM shop_events WHERE status = 1 GROUP BY ALL
  UNION ALL
  SELECT 'duration', stage, event_year, event_month, event_date, event_hour, 'fresh', CAST(trunc(sum(minutes)::DOUBLE / count(*)) AS BIGINT) FROM pairs GROUP BY ALL
  UNION ALL SELECT 'throughput', stage, event_year, event_month, event_date, event_hour, 'stored', total_items FROM legacy_throughput
  UNION ALL SELECT 'duration', stage, event_year, event_month, event_date, event_hour, 'stored', avg_minutes FROM legacy_duration
), sides AS (
  SELECT summary, stage, event_year, event_month, event_date, event_hour,
         max(CASE WHEN side = 'stored' THEN v END) AS stored_value, max(CASE WHEN side = 'fresh' THEN v END) AS fresh_value
  FROM rows_ GROUP BY ALL
)
SELECT summary, stage, event_year, event_month, event_date, event_hour,
       CASE WHEN stored_value IS NULL THEN 'not_stored' WHEN fresh_value IS NULL THEN 'not_in_log' ELSE 'stale' END AS finding,
       stored_value, fresh_value
FROM sides WHERE stored_value IS DISTINCT FROM fresh_value
