-- Per top trend: distinct users, converting users and the largest single user's share of weighted conversions.
WITH t AS ({{trending_ngrams}}),
u AS (
  SELECT ngram, user_id,
         sum((num_click_out_events * $w_click + num_save_events * $w_save)
             * CASE WHEN is_image_area THEN $w_image ELSE 1 END) AS w
  FROM {{search_ngrams}} o WHERE ngram IN (SELECT ngram FROM t) GROUP BY ngram, user_id
),
g AS (
  SELECT ngram, count(*) AS users, count(*) FILTER (WHERE w > 0) AS converting_users, max(w) AS top, sum(w) AS total
  FROM u GROUP BY ngram
)
SELECT t.ngram, t.engagement_score, CAST(coalesce(g.users, 0) AS BIGINT) AS users,
       CAST(coalesce(g.converting_users, 0) AS BIGINT) AS converting_users,
       CASE WHEN g.total > 0 THEN CAST(g.top AS DOUBLE) / CAST(g.total AS DOUBLE) END AS top_user_share
FROM t LEFT JOIN g ON g.ngram = t.ngram
