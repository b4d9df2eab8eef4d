SELECT recording_id,
  CASE WHEN regexp_matches(wav_path, '\.[^./]*$') THEN regexp_replace(wav_path, '\.[^./]*$', '.eaf')
       ELSE wav_path || '.eaf' END AS eaf_path,
  eaf_exists AS has_sidecar,
  CASE WHEN sample_rate > 0 THEN n_samples * 1000 // sample_rate END AS duration_ms,
  CASE WHEN sample_rate IS NULL OR channels IS NULL OR n_samples IS NULL THEN 'no_header'
       WHEN lower(regexp_extract(wav_path, '\.([^./]*)$', 1)) <> 'wav' THEN 'bad_extension'
       WHEN NOT eaf_exists THEN 'no_sidecar'
       ELSE 'ok' END AS status
FROM recordings
