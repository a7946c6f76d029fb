-- Sessions with a conversion of a listing they showed, from then to half an hour after their end.
WITH s AS (SELECT user_id, session_start, session_end FROM {{user_search_sessions}} s0),
e AS (SELECT 'c' AS kind, user_id, item_id, created_at FROM click_out UNION ALL SELECT 's', user_id, item_id, created_at FROM saved),
hits AS (
  SELECT DISTINCT s.user_id, s.session_start, e.kind
  FROM s JOIN {{unified_searches}} r ON r.user_id = s.user_id AND r.created_at BETWEEN s.session_start AND s.session_end
  JOIN e ON e.user_id = r.user_id AND e.item_id = r.item_id AND e.created_at >= r.created_at AND e.created_at <= s.session_end + INTERVAL 30 MINUTE
), f AS (
  SELECT s.*, CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day,
         (user_id, session_start, 'c') IN (SELECT (user_id, session_start, kind) FROM hits) AS clicked,
         (user_id, session_start, 's') IN (SELECT (user_id, session_start, kind) FROM hits) AS saved
  FROM s
)
SELECT *, avg(CASE WHEN clicked OR saved THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY day) AS day_conversion_share FROM f
