-- Dates to recompute for the batch received at or after 2025-05-11 00:00.
WITH batch AS (SELECT * FROM shop_events WHERE received_at >= TIMESTAMP '2025-05-11 00:00:00')
SELECT DISTINCT 'throughput' AS summary, event_date FROM batch WHERE status = 1
UNION
SELECT DISTINCT 'duration' AS summary, s.event_date FROM shop_events s
WHERE s.status = 0 AND EXISTS (SELECT 1 FROM batch b WHERE b.status IN (0, 1) AND b.lot_id = s.lot_id AND b.stage = s.stage)
