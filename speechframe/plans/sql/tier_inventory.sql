WITH listing AS (
  SELECT DISTINCT recording_id, unnest(tier_names) AS tier FROM recordings WHERE eaf_exists
), ann AS (
  SELECT recording_id, tier, count(*) AS n FROM (SELECT DISTINCT * FROM annotations) GROUP BY ALL
)
SELECT l.tier, count(*) AS n_recordings,
       sum(CASE WHEN a.n IS NULL THEN 1 ELSE 0 END) AS n_empty,
       coalesce(sum(a.n), 0) AS n_annotations
FROM listing l LEFT JOIN ann a USING (recording_id, tier)
GROUP BY l.tier
