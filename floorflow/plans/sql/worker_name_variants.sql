-- Worker ids logged under several name spellings.
SELECT worker_id, list_sort(list(DISTINCT worker_name)) AS names, count(*) AS events
FROM shop_events GROUP BY worker_id HAVING count(DISTINCT worker_name) >= 2
