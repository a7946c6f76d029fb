SELECT ngram, num_converting_users FROM {{ngram_stats}} s
