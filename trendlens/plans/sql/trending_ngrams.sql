-- Top k with min-max normalization over the kept rows, rounded half up to 4 decimals.
SELECT ngram, num_search_query_events, num_click_out_events, num_save_events, num_converting_users, engagement_score,
       CAST(coalesce(((engagement_score - mn) * 20000 + (mx - mn)) // (2 * nullif(mx - mn, 0)) / 10000.0, 0)
            AS DOUBLE) AS normalized_score
FROM (
  SELECT *, min(engagement_score) OVER () AS mn, max(engagement_score) OVER () AS mx
  FROM {{top_k_ngrams}} k
) t
ORDER BY engagement_score DESC, ngram
