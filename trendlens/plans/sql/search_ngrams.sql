-- Every n-gram position of every search key.
SELECT id, CAST(pos AS INTEGER) AS pos, array_to_string(tokens[pos:pos + $n - 1], ' ') AS ngram,
       user_id, is_image_area, num_click_out_events, num_save_events
FROM (
  SELECT *, unnest(generate_series(1, len(tokens) - $n + 1)) AS pos
  FROM {{search_tokens}} t
  WHERE len(tokens) >= $n
) x
