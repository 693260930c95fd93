-- Stored cycles after inserting the cycles of unrecorded lots.
WITH b AS (
  SELECT lot_id,
         min(CASE WHEN stage_position = 0 AND status = 0 THEN event_ts END) AS cycle_start,
         max(CASE WHEN stage_position = 2 AND status = 1 THEN event_ts END) AS cycle_end,
         CAST(max(event_year) AS INTEGER) AS event_year, CAST(max(event_month) AS INTEGER) AS event_month,
         max(event_date) AS event_date, CAST(max(event_hour) AS INTEGER) AS event_hour
  FROM shop_events GROUP BY lot_id
), cycles AS (
  SELECT lot_id, cycle_start, cycle_end,
         CAST(date_diff('minute', date_trunc('minute', cycle_start), date_trunc('minute', cycle_end)) AS BIGINT) AS cycle_minutes,
         event_year, event_month, event_date, event_hour
  FROM b WHERE cycle_start IS NOT NULL AND cycle_end IS NOT NULL
)
SELECT lot_id, cycle_start, cycle_end, cycle_minutes, event_year, event_month, event_date, event_hour FROM recorded_cycles
UNION ALL
SELECT * FROM cycles c WHERE NOT EXISTS (SELECT 1 FROM recorded_cycles r WHERE r.lot_id = c.lot_id)
