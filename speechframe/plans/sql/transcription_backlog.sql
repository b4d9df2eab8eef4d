WITH rows AS (SELECT DISTINCT * FROM annotations),
speech AS (
  SELECT recording_id, sum(end_ms - start_ms) AS vad_ms FROM rows
  WHERE tier = '_vad' AND end_ms > start_ms GROUP BY recording_id
), transcribed AS (
  SELECT DISTINCT recording_id FROM rows
  WHERE tier IN ('_asr', 'transcription') AND value IS NOT NULL
    AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
)
SELECT r.site, count(*) AS n_recordings, sum(s.vad_ms)::BIGINT AS vad_ms
FROM speech s LEFT JOIN recordings r USING (recording_id)
WHERE s.recording_id NOT IN (SELECT recording_id FROM transcribed)
GROUP BY r.site
