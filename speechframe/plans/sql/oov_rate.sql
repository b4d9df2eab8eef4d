WITH lm AS (
  SELECT DISTINCT unnest(string_split_regex(trim(regexp_replace(lower(regexp_replace(text, '[,?.!\-;:"%“”‘�]', '', 'g')), '\s+', ' ', 'g')), ' ')) AS word
  FROM lm_lines WHERE text IS NOT NULL
), t AS (
  SELECT split AS testset,
    unnest(string_split_regex(trim(regexp_replace(lower(regexp_replace(sentence, '[,?.!\-;:"%“”‘�]', '', 'g')), '\s+', ' ', 'g')), ' ')) AS word
  FROM (SELECT DISTINCT split, path, sentence FROM manifests
        WHERE sentence IS NOT NULL AND regexp_matches(split, '^(test|cv[0-9]{2})$'))
), toks AS (SELECT * FROM t WHERE word <> '')
SELECT testset, count(*) AS n_tokens,
  count(*) FILTER (WHERE word NOT IN (SELECT word FROM lm WHERE word <> '')) AS n_oov,
  (count(*) FILTER (WHERE word NOT IN (SELECT word FROM lm WHERE word <> ''))) / count(*) AS oov_rate,
  count(DISTINCT word) FILTER (WHERE word NOT IN (SELECT word FROM lm WHERE word <> '')) AS n_types_oov
FROM toks GROUP BY testset
