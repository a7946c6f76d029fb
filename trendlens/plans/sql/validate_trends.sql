-- Violations of the five trend-table assertions.
WITH t AS ({{trending_ngrams}})
SELECT 'unique_ngram' AS "check", ngram AS value, CAST(count(*) AS BIGINT) AS "count"
FROM t WHERE ngram IS NOT NULL GROUP BY ngram HAVING count(*) > 1
UNION ALL SELECT 'not_null_ngram', NULL, 1 FROM t WHERE ngram IS NULL
UNION ALL SELECT 'not_null_engagement_score', NULL, 1 FROM t WHERE engagement_score IS NULL
UNION ALL SELECT 'not_null_normalized_score', NULL, 1 FROM t WHERE normalized_score IS NULL
UNION ALL SELECT 'range_normalized_score', CAST(normalized_score AS VARCHAR), 1 FROM t
  WHERE normalized_score < 0 OR normalized_score > 1
