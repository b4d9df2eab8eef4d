WITH c AS (SELECT clip_id, lang FROM clip_embeddings WHERE embedding IS NOT NULL),
per AS (SELECT lang, count(*) AS n_l FROM c GROUP BY lang)
SELECT c.clip_id, c.lang,
  (SELECT count(*) FROM c)::DOUBLE / ((SELECT count(*) FROM per) * per.n_l) AS weight
FROM c JOIN per USING (lang)
