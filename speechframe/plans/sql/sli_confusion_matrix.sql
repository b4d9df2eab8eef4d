SELECT a.value AS truth, b.value AS predicted, count(*) AS n
FROM (SELECT DISTINCT * FROM annotations WHERE tier = 'lang' AND value IS NOT NULL) a
JOIN (SELECT DISTINCT * FROM annotations WHERE tier = '_sli' AND value IS NOT NULL) b
  ON a.recording_id = b.recording_id AND a.start_ms = b.start_ms AND a.end_ms = b.end_ms
GROUP BY a.value, b.value
