-- Events whose stage is no route stage name, with the folded match.
SELECT e.event_id, e.stage, r.stage AS folded_match
FROM shop_events e LEFT JOIN route_stages r ON upper(rtrim(e.stage, ' ')) = upper(rtrim(r.stage, ' '))
WHERE e.stage NOT IN (SELECT stage FROM route_stages)
