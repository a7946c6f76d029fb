-- Raw a-z tokens of each key that are stop words longer than 2 letters.
WITH t AS (SELECT id, unnest(regexp_extract_all(text, '[a-z]+')) AS word FROM {{attributed_searches}} a)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT id) AS BIGINT) AS search_keys
FROM t WHERE length(word) > 2 AND list_contains($stop_words, word)
GROUP BY word
