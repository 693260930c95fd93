-- Events logged several times under different ids.
SELECT lot_id, stage, status, event_ts, count(*) AS copies, list_sort(list(event_id)) AS event_ids,
       CAST(sum(item_qty) AS BIGINT) AS items
FROM shop_events GROUP BY lot_id, stage, status, event_ts HAVING count(*) >= 2
