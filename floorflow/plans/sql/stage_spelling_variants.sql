-- Raw stage spellings per folded key.
WITH s AS (SELECT stage, upper(rtrim(stage, ' ')) AS folded_stage, count(*) AS events FROM shop_events GROUP BY stage)
SELECT stage, folded_stage, events, count(*) OVER (PARTITION BY folded_stage) AS spellings FROM s
