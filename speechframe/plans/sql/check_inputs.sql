SELECT recording_id, 'no_audio' AS reason FROM recordings
WHERE recording_id NOT IN (SELECT recording_id FROM audio_chunks)
UNION ALL
SELECT recording_id, 'no_sidecar' FROM recordings WHERE NOT eaf_exists
UNION ALL
SELECT recording_id, 'no_tier' FROM recordings
WHERE eaf_exists AND NOT coalesce(list_contains(tier_names, '_vad'), false)
