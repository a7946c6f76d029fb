-- Connected families of n-grams sharing a search key: smallest member and size.
WITH RECURSIVE e AS (SELECT DISTINCT ngram, id FROM {{search_ngrams}} o),
reach(ngram, comp) AS (
  SELECT ngram, ngram FROM e
  UNION
  SELECT e2.ngram, r.comp FROM reach r JOIN e e1 ON e1.ngram = r.ngram JOIN e e2 ON e2.id = e1.id
),
c AS (SELECT ngram, min(comp) AS component FROM reach GROUP BY ngram)
SELECT c.ngram, c.component, s.size
FROM c JOIN (SELECT component, CAST(count(*) AS BIGINT) AS size FROM c GROUP BY component) s USING (component)
