-- Pairs and the smallest pair-minute values reaching 50% and 90% of each stage and start month, by brute-force pairing.
WITH p AS (
  SELECT s.stage, s.event_year, s.event_month,
         date_diff('minute', date_trunc('minute', s.event_ts), date_trunc('minute', e.event_ts)) AS d
  FROM shop_events s JOIN shop_events e ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
  WHERE s.status = 0 AND e.status = 1
),
h AS (SELECT stage, event_year, event_month, d, count(*) AS n FROM p GROUP BY ALL),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY stage, event_year, event_month ORDER BY d ROWS UNBOUNDED PRECEDING) AS cum,
         sum(n) OVER (PARTITION BY stage, event_year, event_month) AS total
  FROM h
)
SELECT stage, event_year, event_month, CAST(max(total) AS BIGINT) AS pairs,
       CAST(min(d) FILTER (WHERE cum * 100 >= total * 50) AS BIGINT) AS p50_minutes,
       CAST(min(d) FILTER (WHERE cum * 100 >= total * 90) AS BIGINT) AS p90_minutes
FROM r GROUP BY stage, event_year, event_month
