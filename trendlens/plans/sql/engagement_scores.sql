SELECT ngram, engagement_score FROM {{ngram_stats}} s
