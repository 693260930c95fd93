-- Paths of finished lots over the route, by first starts.
WITH cycles AS (
  SELECT lot_id, date_diff('minute', date_trunc('minute', a), date_trunc('minute', b)) AS minutes
  FROM (SELECT lot_id, min(event_ts) FILTER (stage_position = 0 AND status = 0) AS a, max(event_ts) FILTER (stage_position = 2 AND status = 1) AS b FROM shop_events GROUP BY lot_id)
  WHERE a IS NOT NULL AND b IS NOT NULL
),
firsts AS (
  SELECT e.lot_id, r.seq, r.stage, min(e.event_ts) AS first
  FROM shop_events e JOIN route_stages r ON upper(rtrim(e.stage, ' ')) = upper(rtrim(r.stage, ' ')) WHERE e.status = 0 GROUP BY ALL
),
paths AS (
  SELECT c.lot_id, any_value(c.minutes) AS minutes, COALESCE(list(f.stage ORDER BY f.first, f.seq) FILTER (f.stage IS NOT NULL), []) AS path
  FROM cycles c LEFT JOIN firsts f ON c.lot_id = f.lot_id GROUP BY c.lot_id
)
SELECT path, count(*) AS lots, avg(minutes) AS mean_minutes, path = (SELECT list(stage ORDER BY seq) FROM route_stages) AS as_planned
FROM paths GROUP BY path
