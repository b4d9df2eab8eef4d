WITH rows AS (
  SELECT r.site, date_trunc('month', r.recorded_at)::TIMESTAMP AS month,
    lower(regexp_replace(a.value, '^\s+|\s+$', '', 'g')) AS label, a.end_ms - a.start_ms AS d
  FROM (SELECT DISTINCT * FROM annotations WHERE tier = '_sli' AND value IS NOT NULL AND end_ms > start_ms) a
  LEFT JOIN recordings r USING (recording_id)
), per AS (
  SELECT site, month, label, count(*) AS n_regions, sum(d) AS total_ms FROM rows GROUP BY site, month, label
)
SELECT site, month, label, n_regions, total_ms,
  total_ms / sum(total_ms) OVER (PARTITION BY site, month) AS share
FROM per
