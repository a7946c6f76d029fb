-- Neighbouring different texts within a session, in order of time and text.
WITH s AS (SELECT user_id, session_start, session_end FROM {{user_search_sessions}} s0),
t AS (
  SELECT DISTINCT s.user_id, s.session_start, c.created_at, c.text
  FROM s JOIN {{clean_searches}} c ON c.user_id = s.user_id AND c.created_at BETWEEN s.session_start AND s.session_end
), p AS (
  SELECT user_id, lag(text) OVER (PARTITION BY user_id, session_start ORDER BY created_at, text) AS from_text, text AS to_text FROM t
)
SELECT from_text, to_text, count(*) AS reformulations, count(DISTINCT user_id) AS users
FROM p WHERE from_text <> to_text GROUP BY ALL
