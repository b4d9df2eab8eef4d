WITH counted AS (
  SELECT recording_id, tier, annotation_id, start_ms, end_ms, value, count(*) AS copies
  FROM annotations GROUP BY ALL
), dups AS (
  SELECT c.recording_id, c.tier, c.annotation_id, c.start_ms, c.end_ms, 'duplicate' AS reason
  FROM counted c, range(1, c.copies) r(k)
), first AS (
  SELECT c.*, CASE
      WHEN c.start_ms < 0 OR c.end_ms <= c.start_ms THEN 'bad_bounds'
      WHEN r.n_samples IS NOT NULL AND r.sample_rate IS NOT NULL
           AND c.end_ms > r.n_samples * 1000.0 / r.sample_rate THEN 'past_end'
      WHEN c.value IS NULL THEN 'null_value' END AS reason
  FROM counted c LEFT JOIN recordings r USING (recording_id)
), ok AS (SELECT * FROM first WHERE reason IS NULL), reach AS (
  SELECT *, max(end_ms) OVER (PARTITION BY recording_id, tier ORDER BY start_ms, annotation_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ok
)
SELECT * FROM dups
UNION ALL
SELECT recording_id, tier, annotation_id, start_ms, end_ms, reason FROM first WHERE reason IS NOT NULL
UNION ALL
SELECT recording_id, tier, annotation_id, start_ms, end_ms, 'overlap' FROM reach
WHERE tier <> 'speech' AND prev_end > start_ms
