-- Rows of each listed account in each log.
SELECT l.user_id, CAST(l.listed AS BIGINT) AS listed,
       CAST((SELECT count(*) FROM search_history s WHERE s.user_id = l.user_id) AS BIGINT) AS search_rows,
       CAST((SELECT count(*) FROM search_area_history s WHERE s.user_id = l.user_id) AS BIGINT) AS area_rows,
       CAST((SELECT count(*) FROM click_out s WHERE s.user_id = l.user_id) AS BIGINT) AS click_rows,
       CAST((SELECT count(*) FROM saved s WHERE s.user_id = l.user_id) AS BIGINT) AS save_rows
FROM (SELECT user_id, count(*) AS listed FROM excluded_user_ids WHERE user_id IS NOT NULL GROUP BY user_id) l
