-- Distinct normalized texts holding a letter other than a to z, with their clean tokens.
SELECT text, CAST(count(*) AS BIGINT) AS searches,
       list_filter(regexp_extract_all(text, '[a-z]+'),
                   lambda t: length(t) > $min_len AND NOT list_contains($stop_words, t)) AS tokens
FROM {{clean_searches}} q
WHERE regexp_matches(regexp_replace(text, '[a-z]', '', 'g'), '\p{L}')
GROUP BY text
