-- Top display rows of the trend table, ranked, scores as doubles.
SELECT rank, ngram, num_search_query_events, num_click_out_events, num_save_events, num_converting_users,
       CAST(engagement_score AS DOUBLE) AS engagement_score, normalized_score
FROM {{rank_trends}} r WHERE rank <= $top_k_display
