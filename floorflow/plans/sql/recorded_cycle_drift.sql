-- Recorded cycles whose lot now recomputes differently.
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
SELECT r.lot_id, r.cycle_start AS recorded_start, r.cycle_end AS recorded_end, r.cycle_minutes AS recorded_minutes,
       c.cycle_start AS fresh_start, c.cycle_end AS fresh_end, c.cycle_minutes AS fresh_minutes,
       CAST(date_diff('minute', date_trunc('minute', r.cycle_start), date_trunc('minute', c.cycle_start)) AS BIGINT) AS start_shift_minutes,
       CAST(date_diff('minute', date_trunc('minute', r.cycle_end), date_trunc('minute', c.cycle_end)) AS BIGINT) AS end_shift_minutes
FROM recorded_cycles r JOIN cycles c ON r.lot_id = c.lot_id
WHERE r.cycle_start <> c.cycle_start OR r.cycle_end <> c.cycle_end OR r.cycle_minutes <> c.cycle_minutes
