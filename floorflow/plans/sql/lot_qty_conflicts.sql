-- Lots carrying more than one item quantity.
SELECT lot_id, count(DISTINCT item_qty) AS distinct_qty, min(item_qty) AS min_qty, max(item_qty) AS max_qty, count(*) AS events
FROM shop_events GROUP BY lot_id HAVING count(DISTINCT item_qty) >= 2
