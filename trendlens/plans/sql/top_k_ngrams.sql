-- The k highest scores, ties by ngram.
SELECT ngram, num_search_query_events, num_click_out_events, num_save_events, num_converting_users, engagement_score
FROM {{ngram_stats}} s
ORDER BY engagement_score DESC, ngram
LIMIT $top_k
