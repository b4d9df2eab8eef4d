WITH rows AS (
  SELECT recording_id, start_ms, end_ms, annotation_id, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS label
  FROM (SELECT DISTINCT * FROM annotations WHERE tier = '_sli' AND value IS NOT NULL)
), seq AS (
  SELECT *, lag(label) OVER (PARTITION BY recording_id ORDER BY start_ms, end_ms, annotation_id) AS prev FROM rows
)
SELECT recording_id, count(*) AS n_regions,
  sum(CASE WHEN prev IS NOT NULL AND prev <> label THEN 1 ELSE 0 END) AS n_switches,
  count(DISTINCT label) AS n_languages
FROM seq GROUP BY recording_id
