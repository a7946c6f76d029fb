SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start, ngram,
       CAST(count(*) AS BIGINT) AS occurrences
FROM {{ngram_row_counts}} g GROUP BY 1, 2
