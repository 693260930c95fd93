-- Events with undeclared codes or non-positive quantities.
SELECT event_id, status, stage_position, item_qty, problems FROM (
  SELECT event_id, status, stage_position, item_qty,
         list_filter([CASE WHEN status NOT IN (0, 1, 2) THEN 'status' END,
                      CASE WHEN stage_position NOT IN (0, 1, 2) THEN 'position' END,
                      CASE WHEN item_qty <= 0 THEN 'quantity' END], lambda x: x IS NOT NULL) AS problems
  FROM shop_events
) t WHERE len(problems) > 0
