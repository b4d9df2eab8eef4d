WITH regions AS (
  SELECT DISTINCT recording_id, annotation_id, start_ms, end_ms, value
  FROM annotations WHERE tier = '_sli' AND value IS NOT NULL AND regexp_matches(value, 'eng')
), texts AS (
  SELECT recording_id, start_ms, end_ms, arg_min(value, annotation_id) AS text
  FROM (SELECT DISTINCT * FROM annotations WHERE tier = 'transcription') GROUP BY ALL
)
SELECT r.recording_id, r.start_ms, r.end_ms,
  CASE WHEN r.value = 'eng' THEN t.text ELSE '' END AS value
FROM regions r LEFT JOIN texts t USING (recording_id, start_ms, end_ms)
