SELECT DISTINCT recording_id, annotation_id, start_ms, end_ms, value
FROM annotations WHERE tier = '_sli' AND value IS NOT NULL AND regexp_matches(value, 'eng')
