SELECT ngram, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM {{ngram_row_counts}} g GROUP BY ngram
