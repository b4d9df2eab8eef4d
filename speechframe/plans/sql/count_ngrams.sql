WITH toks AS (
  SELECT ['<s>'] || string_split_regex(trim(regexp_replace(text, '\s+', ' ', 'g')), ' ') || ['</s>'] AS t
  FROM lm_lines
  WHERE text IS NOT NULL AND trim(regexp_replace(text, '\s+', ' ', 'g')) <> ''
), uni AS (
  SELECT 1 AS n, unnest(t) AS ngram FROM toks
), bi AS (
  SELECT 2 AS n, t[i] || ' ' || t[i + 1] AS ngram
  FROM toks, range(1, len(t)) r(i)
)
SELECT n::INTEGER AS n, ngram, count(*) AS count FROM (SELECT * FROM uni UNION ALL SELECT * FROM bi) GROUP BY n, ngram
