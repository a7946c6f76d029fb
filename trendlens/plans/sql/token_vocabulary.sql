-- Per clean token: positions over all keys, keys containing it, distinct users.
WITH t AS (SELECT id, user_id, unnest(tokens) AS token FROM {{search_tokens}} k)
SELECT token, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT id) AS BIGINT) AS search_keys,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM t GROUP BY token
