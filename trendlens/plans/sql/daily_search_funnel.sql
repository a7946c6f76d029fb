-- Per UTC day: rows kept after exclusion (search rows also need a user and non-blank text) and their accounts.
WITH s AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, user_id, is_image_area FROM {{search_rows_all}} a
), c AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, user_id FROM click_out
  WHERE user_id NOT IN (SELECT user_id FROM excluded_user_ids)
), v AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, user_id FROM saved
  WHERE user_id NOT IN (SELECT user_id FROM excluded_user_ids)
), days AS (SELECT day FROM s UNION SELECT day FROM c UNION SELECT day FROM v)
SELECT d.day,
       CAST(coalesce(s1.search_rows, 0) AS BIGINT) AS search_rows,
       CAST(coalesce(s1.area_rows, 0) AS BIGINT) AS area_rows,
       CAST(coalesce(s1.searchers, 0) AS BIGINT) AS searchers,
       CAST(coalesce(c1.click_rows, 0) AS BIGINT) AS click_rows,
       CAST(coalesce(v1.save_rows, 0) AS BIGINT) AS save_rows,
       CAST(coalesce(c1.clickers, 0) AS BIGINT) AS clickers,
       CAST(coalesce(v1.savers, 0) AS BIGINT) AS savers
FROM days d
LEFT JOIN (SELECT day, count(*) FILTER (WHERE NOT is_image_area) AS search_rows,
                  count(*) FILTER (WHERE is_image_area) AS area_rows, count(DISTINCT user_id) AS searchers
           FROM s GROUP BY day) s1 ON s1.day = d.day
LEFT JOIN (SELECT day, count(*) AS click_rows, count(DISTINCT user_id) AS clickers FROM c GROUP BY day) c1 ON c1.day = d.day
LEFT JOIN (SELECT day, count(*) AS save_rows, count(DISTINCT user_id) AS savers FROM v GROUP BY day) v1 ON v1.day = d.day
