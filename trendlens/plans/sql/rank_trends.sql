SELECT CAST(row_number() OVER (ORDER BY engagement_score DESC, ngram) AS INTEGER) AS rank, *
FROM {{trending_ngrams}} t
