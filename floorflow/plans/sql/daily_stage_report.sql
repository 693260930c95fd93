-- Daily items finished per stage from the refreshed hourly throughput.
WITH fresh AS (
  SELECT stage, event_year, event_month, event_date, event_hour, CAST(sum(item_qty) AS BIGINT) AS total_items
  FROM shop_events WHERE status = 1
  GROUP BY stage, event_year, event_month, event_date, event_hour
), refreshed AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT l.stage, l.event_year, l.event_month, l.event_date, l.event_hour, CAST(l.total_items AS BIGINT)
  FROM legacy_throughput l
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.stage = l.stage AND f.event_year = l.event_year
                    AND f.event_month = l.event_month AND f.event_date = l.event_date AND f.event_hour = l.event_hour)
)
SELECT stage, event_date, count(*) AS hours, CAST(sum(total_items) AS BIGINT) AS total_items
FROM refreshed GROUP BY stage, event_date
