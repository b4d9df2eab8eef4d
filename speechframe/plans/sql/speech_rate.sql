SELECT recording_id, tier, count(*) AS n_regions,
  sum(len(string_split_regex(trim(regexp_replace(value, '\s+', ' ', 'g')), ' '))) AS n_words,
  sum(end_ms - start_ms) AS speech_ms,
  sum(len(string_split_regex(trim(regexp_replace(value, '\s+', ' ', 'g')), ' '))) * 60000.0 / sum(end_ms - start_ms) AS words_per_minute
FROM (SELECT DISTINCT * FROM annotations
      WHERE tier IN ('_asr', 'transcription') AND value IS NOT NULL
        AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> '' AND end_ms > start_ms)
GROUP BY recording_id, tier
