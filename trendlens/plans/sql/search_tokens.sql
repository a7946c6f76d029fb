-- Clean tokens of each search key: a-z runs longer than the minimum that are not stop words.
SELECT id, user_id, is_image_area, num_click_out_events, num_save_events,
       list_filter(regexp_extract_all(text, '[a-z]+'),
                   lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS tokens
FROM {{attributed_searches}} a
