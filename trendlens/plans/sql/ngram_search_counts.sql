-- Most-searched n-grams by key positions over the week, keys collapsed.
WITH k AS (SELECT id, min(text) AS text FROM {{clean_searches}} c GROUP BY id),
t AS (SELECT list_filter(regexp_extract_all(text, '[a-z]+'),
                         lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS tokens FROM k),
g AS (
  SELECT array_to_string(tokens[pos:pos + $n - 1], ' ') AS ngram
  FROM (SELECT *, unnest(generate_series(1, len(tokens) - $n + 1)) AS pos FROM t WHERE len(tokens) >= $n) x
)
SELECT ngram, CAST(count(*) AS BIGINT) AS occurrences FROM g GROUP BY ngram
ORDER BY occurrences DESC, ngram LIMIT 10
