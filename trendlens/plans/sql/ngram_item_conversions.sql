-- Per n-gram and item, the search rows that a first click or first save followed.
WITH r AS (
  SELECT c.user_id, c.item_id, k.created_at IS NOT NULL AS clicked, v.created_at IS NOT NULL AS saved,
         list_filter(regexp_extract_all(c.text, '[a-z]+'), lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS toks
  FROM {{clean_searches}} c
  LEFT JOIN {{first_clicks}} k ON k.user_id = c.user_id AND k.item_id = c.item_id AND k.created_at >= c.created_at
  LEFT JOIN {{first_saves}} v ON v.user_id = c.user_id AND v.item_id = c.item_id AND v.created_at >= c.created_at
), g AS (
  SELECT unnest(list_distinct([array_to_string(toks[i : i + $n - 1], ' ') for i in range(1, len(toks) - $n + 2)])) AS ngram, * FROM r
  WHERE clicked OR saved
)
SELECT ngram, item_id, count(*) FILTER (WHERE clicked) AS clicks, count(*) FILTER (WHERE saved) AS saves, count(DISTINCT user_id) AS users
FROM g GROUP BY ngram, item_id
