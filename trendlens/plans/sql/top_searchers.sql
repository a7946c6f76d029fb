-- Accounts with the most eligible search rows in the window.
WITH e AS ({{eligible_searches}}),
k AS (SELECT user_id, count(DISTINCT id) AS search_keys FROM {{clean_searches}} c GROUP BY user_id),
r AS (SELECT user_id, count(*) AS search_rows FROM e GROUP BY user_id)
SELECT r.user_id, CAST(r.search_rows AS BIGINT) AS search_rows, CAST(coalesce(k.search_keys, 0) AS BIGINT) AS search_keys,
       r.search_rows / (SELECT count(*) FROM e)::DOUBLE AS share
FROM r LEFT JOIN k ON k.user_id = r.user_id
ORDER BY r.search_rows DESC, r.user_id
LIMIT 20
