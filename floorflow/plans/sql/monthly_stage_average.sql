-- CHECKOUT's April 2025 average from the refreshed hourly durations.
WITH fresh AS (
  SELECT s.stage, s.event_year, s.event_month, s.event_date, s.event_hour,
         CAST(trunc(sum(date_diff('minute', date_trunc('minute', s.event_ts), date_trunc('minute', e.event_ts)))::DOUBLE / count(*)) AS BIGINT) AS avg_minutes
  FROM shop_events s JOIN shop_events e
    ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
  WHERE s.status = 0 AND e.status = 1
  GROUP BY s.stage, s.event_year, s.event_month, s.event_date, s.event_hour
), refreshed AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT l.stage, l.event_year, l.event_month, l.event_date, l.event_hour, CAST(l.avg_minutes AS BIGINT)
  FROM legacy_duration l
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.stage = l.stage AND f.event_year = l.event_year
                    AND f.event_month = l.event_month AND f.event_date = l.event_date AND f.event_hour = l.event_hour)
)
SELECT 'CHECKOUT' AS stage, CAST(trunc(sum(avg_minutes)::DOUBLE / count(avg_minutes)) AS BIGINT) AS avg_minutes
FROM refreshed WHERE stage = 'CHECKOUT' AND event_year = 2025 AND event_month = 4
