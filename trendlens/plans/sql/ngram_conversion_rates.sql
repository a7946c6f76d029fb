SELECT ngram, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(*) FILTER (WHERE num_click_out_events > 0 OR num_save_events > 0) AS BIGINT) AS converted,
       CAST(count(*) FILTER (WHERE num_click_out_events > 0 OR num_save_events > 0) AS DOUBLE) / count(*) AS rate
FROM {{search_ngrams}} o GROUP BY ngram
