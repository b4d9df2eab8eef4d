SELECT a.* FROM annotations a
WHERE NOT (a.tier = '_vad' AND a.recording_id IN (
  SELECT recording_id FROM recordings WHERE eaf_exists AND coalesce(list_contains(tier_names, '_sli'), false)))
