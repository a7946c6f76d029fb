SELECT user_id AS value, CAST(count(*) AS BIGINT) AS count FROM excluded_user_ids
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
