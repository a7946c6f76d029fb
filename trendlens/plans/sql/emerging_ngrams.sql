-- Last-day n-gram counts against the daily average of the seven days before.
WITH r AS (
  SELECT *, CASE WHEN created_at >= TIMESTAMPTZ '$as_of' - INTERVAL 24 HOUR THEN 'current' ELSE 'baseline' END AS w
  FROM {{search_rows_all}} a
  WHERE created_at >= TIMESTAMPTZ '$as_of' - INTERVAL 192 HOUR AND created_at < TIMESTAMPTZ '$as_of'
), k AS (SELECT w, id, min(text) AS text FROM r GROUP BY w, id),
t AS (
  SELECT w, list_filter(regexp_extract_all(text, '[a-z]+'),
                        lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS tokens
  FROM k
), g AS (
  SELECT w, array_to_string(tokens[pos:pos + $n - 1], ' ') AS ngram
  FROM (SELECT *, unnest(generate_series(1, len(tokens) - $n + 1)) AS pos FROM t WHERE len(tokens) >= $n) x
), c AS (
  SELECT ngram, count(*) FILTER (WHERE w = 'current') AS current, count(*) FILTER (WHERE w = 'baseline') AS base
  FROM g GROUP BY ngram
)
SELECT ngram, CAST(current AS BIGINT) AS current, base / 7.0 AS baseline_daily,
       (current + 1) / (base / 7.0 + 1) AS lift
FROM c WHERE current >= 1
ORDER BY lift DESC, current DESC, ngram
LIMIT 20
