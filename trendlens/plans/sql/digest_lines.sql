-- The chat line block of each displayed trend.
SELECT rank, ngram,
       CAST(rank AS VARCHAR) || '. *' || ngram || '*' || chr(10)
       || '    • Engagement: *' || printf('%.2f', normalized_score * 100) || '%*' || chr(10)
       || '    • 🔎 ' || format('{:,}', num_search_query_events) || ' | 🔗 ' || format('{:,}', num_click_out_events)
       || ' | 🩶 ' || format('{:,}', num_save_events) || ' | 👥 ' || format('{:,}', num_converting_users)
       || chr(10) || chr(10) AS line
FROM {{read_top_trends}} r
