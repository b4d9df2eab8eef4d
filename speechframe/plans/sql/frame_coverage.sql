WITH lengths AS (
  SELECT recording_id, ceil((n_samples * 16000 // sample_rate) / 512.0)::BIGINT AS expected_frames
  FROM recordings WHERE n_samples IS NOT NULL AND sample_rate IS NOT NULL AND sample_rate > 0
), per_frame AS (
  SELECT recording_id, frame_idx, count(*) AS c FROM frame_scores GROUP BY ALL
), seen AS (
  SELECT p.recording_id, sum(CASE WHEN p.frame_idx < l.expected_frames THEN 1 ELSE 0 END) AS in_range,
         sum(p.c - 1) AS dups
  FROM per_frame p JOIN lengths l USING (recording_id) GROUP BY p.recording_id
)
SELECT l.recording_id, l.expected_frames, coalesce(s.in_range, 0)::BIGINT AS present_frames,
  coalesce(s.dups, 0)::BIGINT AS duplicate_rows,
  CASE WHEN l.expected_frames > 0 THEN coalesce(s.in_range, 0) / l.expected_frames END AS coverage
FROM lengths l LEFT JOIN seen s USING (recording_id)
