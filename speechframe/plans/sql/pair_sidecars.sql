WITH d AS (
  SELECT recording_id, wav_path,
    CASE WHEN regexp_matches(wav_path, '\.[^./]*$') THEN regexp_replace(wav_path, '\.[^./]*$', '.eaf')
         ELSE wav_path || '.eaf' END AS eaf_path
  FROM recordings
)
SELECT d.recording_id, d.wav_path, d.eaf_path,
  d.eaf_path IN (SELECT eaf_path FROM recordings WHERE eaf_exists) AS eaf_exists
FROM d
