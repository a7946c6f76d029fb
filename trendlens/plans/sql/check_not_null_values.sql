SELECT CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows
FROM search_history
