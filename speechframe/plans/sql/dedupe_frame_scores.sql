SELECT recording_id, frame_idx, max(prob) AS prob, count(*) AS n_rows,
  coalesce(min(prob) < max(prob), false) AS conflict
FROM frame_scores GROUP BY recording_id, frame_idx
