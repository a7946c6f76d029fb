-- Words at one edit from each other, swapped neighbours counting as one.
WITH w AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(list_filter(regexp_extract_all(text, '[a-z]+'), lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t))) AS word
    FROM (SELECT id, min(text) AS text FROM {{clean_searches}} c GROUP BY id)
  ) GROUP BY word
)
SELECT a.word, b.word AS suggestion, a.n AS word_occurrences, b.n AS suggestion_occurrences
FROM w a JOIN w b ON abs(length(a.word) - length(b.word)) <= 1 AND (a.n < b.n OR (a.n = b.n AND a.word > b.word))
WHERE damerau_levenshtein(a.word, b.word) = 1
