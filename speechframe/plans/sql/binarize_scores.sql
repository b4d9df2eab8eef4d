WITH f AS (
  SELECT recording_id, frame_idx, max(coalesce(prob, 0)) AS prob FROM frame_scores GROUP BY ALL
), s AS (
  SELECT *, coalesce(last_value(CASE WHEN prob > 0.5 THEN 1 WHEN prob < 0.5 THEN 0 END IGNORE NULLS)
            OVER (PARTITION BY recording_id ORDER BY frame_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS st
  FROM f
), t AS (
  SELECT *, coalesce(lag(st) OVER (PARTITION BY recording_id ORDER BY frame_idx), 0) AS prev,
         max(frame_idx) OVER (PARTITION BY recording_id) AS last_frame
  FROM s
), e AS (
  SELECT *, sum(CASE WHEN st = 1 AND prev = 0 THEN 1 ELSE 0 END)
            OVER (PARTITION BY recording_id ORDER BY frame_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS region
  FROM t
), r AS (
  SELECT recording_id, region,
    min(CASE WHEN st = 1 AND prev = 0 THEN frame_idx END) AS start_frame,
    coalesce(min(CASE WHEN st = 0 AND prev = 1 THEN frame_idx END), max(last_frame)) AS end_frame
  FROM e WHERE region > 0 GROUP BY recording_id, region
)
SELECT recording_id, start_frame, end_frame,
  0.032::DOUBLE * start_frame + 0.016::DOUBLE AS start_s, 0.032::DOUBLE * end_frame + 0.016::DOUBLE AS end_s
FROM r
