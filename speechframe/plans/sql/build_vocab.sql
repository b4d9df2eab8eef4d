WITH chars AS (
  SELECT DISTINCT CASE WHEN c = '|' THEN ' ' ELSE c END AS c
  FROM (SELECT unnest(string_split(regexp_replace(sentence, '[,?.!\-;:"%“”‘�]', '', 'g'), '')) AS c
        FROM manifests WHERE sentence IS NOT NULL)
  WHERE c <> ''
  UNION SELECT ' '
), numbered AS (
  SELECT CASE WHEN c = ' ' THEN '|' ELSE c END AS token,
         (row_number() OVER (ORDER BY c COLLATE "binary") - 1)::INTEGER AS id
  FROM chars
), n AS (SELECT count(*) AS k FROM chars)
SELECT token, id FROM numbered
UNION ALL
SELECT t.token, (n.k + t.pos)::INTEGER FROM n,
  (VALUES ('<s>', 0), ('</s>', 1), ('<unk>', 2), ('<pad>', 3)) t(token, pos)
