-- Restarts against starts and ends per stage and day.
SELECT stage, event_date, count(*) FILTER (WHERE status = 0) AS starts, count(*) FILTER (WHERE status = 1) AS ends,
       count(*) FILTER (WHERE status = 2) AS restarts,
       CASE WHEN count(*) FILTER (WHERE status = 0) > 0
            THEN (count(*) FILTER (WHERE status = 2))::DOUBLE / count(*) FILTER (WHERE status = 0) END AS restart_share
FROM shop_events WHERE status IN (0, 1, 2) GROUP BY stage, event_date
