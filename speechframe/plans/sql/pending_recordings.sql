SELECT recording_id, eaf_exists AS has_sidecar, false AS clear_tier
FROM recordings
WHERE NOT (eaf_exists AND coalesce(list_contains(tier_names, '_sli'), false))
