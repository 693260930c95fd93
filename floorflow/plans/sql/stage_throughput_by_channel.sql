-- End events and items per channel, stage and hour.
SELECT channel, stage, event_year, event_month, event_date, event_hour, count(*) AS ends, CAST(sum(item_qty) AS BIGINT) AS total_items
FROM shop_events WHERE status = 1 GROUP BY ALL
