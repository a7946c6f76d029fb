-- Stored trend rows as seven typed fields, the score as a double.
SELECT ngram, num_search_query_events, num_click_out_events, num_save_events, num_converting_users,
       CAST(engagement_score AS DOUBLE) AS engagement_score, normalized_score
FROM {{trending_ngrams}} t
