-- Bigram positions over every cleaned search row (rows not collapsed) and distinct users.
WITH t AS (
  SELECT user_id, created_at,
         list_filter(regexp_extract_all(text, '[a-z]+'),
                     lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS tokens
  FROM {{search_rows_all}} a
)
SELECT array_to_string(tokens[pos:pos + $n - 1], ' ') AS ngram, user_id, created_at
FROM (SELECT *, unnest(generate_series(1, len(tokens) - $n + 1)) AS pos FROM t WHERE len(tokens) >= $n) x
