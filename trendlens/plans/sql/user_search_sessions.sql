-- Sessions: per user, a new session when the gap to the previous row exceeds 30 minutes.
WITH r AS (
  SELECT user_id, created_at, is_image_area, text FROM {{unified_searches}} u
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM excluded_user_ids)
), f AS (
  SELECT *, CASE WHEN lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) IS NULL
                   OR created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS is_start
  FROM r
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY created_at, is_start DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM f
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_image_area) AS BIGINT) AS area_rows,
       CAST(count(DISTINCT text) AS BIGINT) AS texts
FROM g GROUP BY user_id, sess
