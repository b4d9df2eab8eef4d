WITH src AS (
  SELECT 'lm' AS source, text FROM lm_lines WHERE text IS NOT NULL
  UNION ALL
  SELECT split, sentence FROM manifests WHERE sentence IS NOT NULL
), w AS (
  SELECT source, unnest(string_split_regex(trim(regexp_replace(lower(regexp_replace(text, '[,?.!\-;:"%“”‘�]', '', 'g')), '\s+', ' ', 'g')), ' ')) AS word
  FROM src
), c AS (
  SELECT source, word, count(*) AS n FROM w WHERE word <> '' GROUP BY source, word
), r AS (
  SELECT source, word, n, row_number() OVER (PARTITION BY source ORDER BY n DESC, word ASC) AS rank FROM c
)
SELECT source, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 20
