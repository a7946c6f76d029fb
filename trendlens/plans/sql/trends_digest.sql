-- Header naming the window, then the lines in rank order.
SELECT '💅🏻 *Top $top_k_display $title over the last $label*' || chr(10) || chr(10)
       || coalesce(string_agg(line, '' ORDER BY rank), '') AS message
FROM {{digest_lines}} d
