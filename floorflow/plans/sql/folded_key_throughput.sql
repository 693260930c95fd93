-- Hourly throughput with stage names folded (upper case, trailing spaces removed).
SELECT upper(rtrim(stage, ' ')) AS stage, event_year, event_month, event_date, event_hour,
       CAST(sum(item_qty) AS BIGINT) AS total_items
FROM shop_events WHERE status = 1
GROUP BY upper(rtrim(stage, ' ')), event_year, event_month, event_date, event_hour
