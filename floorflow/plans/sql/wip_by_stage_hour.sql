-- Open (lot, stage) pairs per stage at the end of every hour, by brute force over the hour grid.
WITH bounds AS (SELECT date_trunc('hour', min(event_ts)) AS lo, date_trunc('hour', max(event_ts)) AS hi FROM shop_events),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM bounds),
stages AS (SELECT DISTINCT stage FROM shop_events),
ev AS (SELECT lot_id, stage, status, event_ts FROM shop_events WHERE status IN (0, 1)),
pairs AS (SELECT DISTINCT lot_id, stage FROM ev),
grid AS (SELECT p.lot_id, p.stage, h.hour_start, h.hour_start + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS t
         FROM pairs p CROSS JOIN hours h),
s AS (SELECT lot_id, stage, event_ts FROM ev WHERE status = 0),
e AS (SELECT lot_id, stage, event_ts FROM ev WHERE status = 1),
g1 AS (SELECT g.*, s.event_ts AS last_start FROM grid g ASOF LEFT JOIN s
       ON g.lot_id = s.lot_id AND g.stage = s.stage AND g.t >= s.event_ts),
g2 AS (SELECT g1.*, e.event_ts AS last_end FROM g1 ASOF LEFT JOIN e
       ON g1.lot_id = e.lot_id AND g1.stage = e.stage AND g1.t >= e.event_ts),
open_counts AS (SELECT stage, hour_start, count(*) AS n FROM g2
                WHERE last_start IS NOT NULL AND (last_end IS NULL OR last_start > last_end) GROUP BY stage, hour_start)
SELECT st.stage, h.hour_start, CAST(COALESCE(o.n, 0) AS BIGINT) AS open_lots
FROM stages st CROSS JOIN hours h LEFT JOIN open_counts o ON o.stage = st.stage AND o.hour_start = h.hour_start
