SELECT site, speaker, count(*) AS n_recordings,
  sum(coalesce(n_samples / sample_rate / 3600.0, 0)) AS hours,
  sum(CASE WHEN eaf_exists THEN coalesce(n_samples / sample_rate / 3600.0, 0) ELSE 0 END) AS hours_with_sidecar,
  sum(CASE WHEN coalesce(list_contains(tier_names, '_vad'), false) THEN coalesce(n_samples / sample_rate / 3600.0, 0) ELSE 0 END) AS hours_vad,
  sum(CASE WHEN coalesce(list_contains(tier_names, '_sli'), false) THEN coalesce(n_samples / sample_rate / 3600.0, 0) ELSE 0 END) AS hours_sli,
  sum(CASE WHEN coalesce(list_contains(tier_names, '_asr'), false) THEN coalesce(n_samples / sample_rate / 3600.0, 0) ELSE 0 END) AS hours_asr
FROM recordings GROUP BY site, speaker
