WITH rows AS (
  SELECT recording_id, tier, start_ms, end_ms FROM annotations
  WHERE tier IN ('speech', '_vad') AND end_ms > start_ms
), edges AS (
  SELECT recording_id, t, sum(da) AS da, sum(db) AS db FROM (
    SELECT recording_id, start_ms AS t, CASE WHEN tier = 'speech' THEN 1 ELSE 0 END AS da,
           CASE WHEN tier = '_vad' THEN 1 ELSE 0 END AS db FROM rows
    UNION ALL
    SELECT recording_id, end_ms, CASE WHEN tier = 'speech' THEN -1 ELSE 0 END,
           CASE WHEN tier = '_vad' THEN -1 ELSE 0 END FROM rows)
  GROUP BY recording_id, t
), sweep AS (
  SELECT recording_id, t,
    sum(da) OVER w AS ca, sum(db) OVER w AS cb,
    lead(t) OVER (PARTITION BY recording_id ORDER BY t) AS t_next
  FROM edges WINDOW w AS (PARTITION BY recording_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lens AS (
  SELECT recording_id,
    sum(CASE WHEN ca > 0 THEN coalesce(t_next - t, 0) ELSE 0 END)::BIGINT AS human_ms,
    sum(CASE WHEN cb > 0 THEN coalesce(t_next - t, 0) ELSE 0 END)::BIGINT AS vad_ms,
    sum(CASE WHEN ca > 0 AND cb > 0 THEN coalesce(t_next - t, 0) ELSE 0 END)::BIGINT AS both_ms
  FROM sweep GROUP BY recording_id
)
SELECT recording_id, human_ms, vad_ms, both_ms, both_ms / human_ms AS recall, both_ms / vad_ms AS precision
FROM lens WHERE human_ms > 0 AND vad_ms > 0
