-- Items finished per stage and hour of the end event.
SELECT stage, event_year, event_month, event_date, event_hour, CAST(sum(item_qty) AS BIGINT) AS total_items
FROM shop_events WHERE status = 1
GROUP BY stage, event_year, event_month, event_date, event_hour
