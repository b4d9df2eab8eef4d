WITH m AS (
  SELECT split, path,
    trim(regexp_replace(regexp_replace(lower(sentence), '[,?.!\-;:"%“”‘�]', '', 'g'), '\s+', ' ', 'g')) AS prepared
  FROM manifests
), tests AS (SELECT * FROM m WHERE regexp_matches(split, '^(test|cv[0-9]{2})$')),
train AS (SELECT * FROM m WHERE split = 'train'),
path_items AS (
  SELECT DISTINCT split, path AS item FROM tests WHERE path IS NOT NULL
), sent_items AS (
  SELECT DISTINCT split, prepared AS item FROM tests WHERE prepared IS NOT NULL AND prepared <> ''
), kinds AS (
  SELECT split, 'path' AS kind, count(*) AS test_size,
         count(*) FILTER (WHERE item IN (SELECT path FROM train)) AS n_shared
  FROM path_items GROUP BY split
  UNION ALL
  SELECT split, 'sentence', count(*),
         count(*) FILTER (WHERE item IN (SELECT prepared FROM train WHERE prepared IS NOT NULL))
  FROM sent_items GROUP BY split
)
SELECT split AS testset, kind, n_shared, test_size FROM kinds WHERE n_shared > 0
