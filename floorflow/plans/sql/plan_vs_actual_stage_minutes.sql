-- Planned minutes of unambiguous lot steps against their actual mean pair minutes.
WITH d AS (SELECT DISTINCT * FROM lot_step_plans),
st AS (
  SELECT d.lot_id, d.seq, r.stage, any_value(d.planned_minutes) AS planned_minutes
  FROM d JOIN route_stages r ON d.seq = r.seq GROUP BY d.lot_id, d.seq, r.stage
  HAVING count(*) = 1 AND any_value(d.planned_minutes) IS NOT NULL
),
p AS (
  SELECT s.lot_id, s.stage, count(*) AS pairs,
         sum(date_diff('minute', date_trunc('minute', s.event_ts), date_trunc('minute', e.event_ts))) AS m
  FROM shop_events s JOIN shop_events e ON s.lot_id = e.lot_id AND s.stage = e.stage AND s.event_ts < e.event_ts
  WHERE s.status = 0 AND e.status = 1 GROUP BY s.lot_id, s.stage
)
SELECT st.lot_id, st.seq, st.stage, st.planned_minutes, p.pairs,
       CAST(trunc(p.m::DOUBLE / p.pairs) AS BIGINT) AS actual_minutes,
       CAST(trunc(p.m::DOUBLE / p.pairs) AS BIGINT) - st.planned_minutes AS delta_minutes
FROM st JOIN p ON st.lot_id = p.lot_id AND st.stage = p.stage
