-- Events whose position disagrees with their stage's route position.
SELECT e.event_id, e.lot_id, e.stage, e.stage_position, r.stage_position AS expected_position
FROM shop_events e JOIN route_stages r ON e.stage = r.stage
WHERE e.stage_position <> r.stage_position
