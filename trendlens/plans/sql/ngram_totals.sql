SELECT ngram, num_search_query_events, num_click_out_events, num_save_events FROM {{ngram_stats}} s
