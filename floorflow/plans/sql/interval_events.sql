-- Start and end events of every scheduled interval, with stable ids.
WITH d AS (SELECT DISTINCT * FROM lot_step_plans),
st AS (
  SELECT d.lot_id, d.seq, r.stage, r.stage_position, count(*) AS n, any_value(d.planned_minutes) AS pm,
         any_value(d.gap_minutes) AS gm, any_value(d.worker_id) AS worker_id, any_value(d.worker_name) AS worker_name
  FROM d JOIN route_stages r ON d.seq = r.seq GROUP BY d.lot_id, d.seq, r.stage, r.stage_position
),
w AS (
  SELECT *,
    sum(CASE WHEN n = 1 AND pm IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY lot_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pp,
    COALESCE(sum(CASE WHEN n = 1 AND gm IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY lot_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gp,
    COALESCE(sum(pm + gm) OVER (PARTITION BY lot_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM st
)
, sched AS (SELECT w.lot_id, w.seq, w.stage, w.stage_position,
       o.release_ts + to_minutes(CAST(w.off AS BIGINT)) AS start_ts,
       o.release_ts + to_minutes(CAST(w.off + w.pm AS BIGINT)) AS end_ts,
       w.worker_id, w.worker_name
FROM w JOIN lot_orders o ON w.lot_id = o.lot_id
WHERE o.release_ts IS NOT NULL AND w.pp = w.seq + 1 AND w.gp = w.seq)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS event_id,
       lot_id, seq, stage, stage_position, status, event_ts, worker_id, worker_name, item_qty, origin, process, channel
FROM (
  SELECT md5(concat_ws(':', CAST(length(s.lot_id) AS VARCHAR), s.lot_id, CAST(s.seq AS VARCHAR), CAST(x.status AS VARCHAR))) AS h,
         s.lot_id, s.seq, s.stage, s.stage_position, x.status,
         CASE WHEN x.status = 0 THEN s.start_ts ELSE s.end_ts END AS event_ts,
         s.worker_id, s.worker_name, o.item_qty, o.origin, o.process, o.channel
  FROM sched s JOIN lot_orders o ON s.lot_id = o.lot_id CROSS JOIN (VALUES (0), (1)) AS x(status)
) t
