-- Per UTC day and n-gram over keys collapsed per day.
WITH k AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, id, min(text) AS text, min(user_id) AS user_id
  FROM {{search_rows_all}} a GROUP BY 1, 2
), t AS (
  SELECT day, id, user_id,
         list_filter(regexp_extract_all(text, '[a-z]+'),
                     lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS tokens
  FROM k
), g AS (
  SELECT day, user_id, array_to_string(tokens[pos:pos + $n - 1], ' ') AS ngram
  FROM (SELECT *, unnest(generate_series(1, len(tokens) - $n + 1)) AS pos FROM t WHERE len(tokens) >= $n) x
)
SELECT day, ngram, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM g GROUP BY day, ngram
