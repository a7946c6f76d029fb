-- Row, NULL and distinct counts, min and max of every column of the five tables.
SELECT 'search_history' AS "table", 'created_at' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(created_at) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count,
       strftime(timezone('UTC', min(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM search_history
UNION ALL
SELECT 'search_history' AS "table", 'user_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(user_id) AS BIGINT) AS null_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count,
       min(user_id) AS min_value, max(user_id) AS max_value
FROM search_history
UNION ALL
SELECT 'search_history' AS "table", 'item_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(item_id) AS BIGINT) AS null_count, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_count,
       min(item_id) AS min_value, max(item_id) AS max_value
FROM search_history
UNION ALL
SELECT 'search_history' AS "table", 'text' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(text) AS BIGINT) AS null_count, CAST(count(DISTINCT text) AS BIGINT) AS distinct_count,
       min(text) AS min_value, max(text) AS max_value
FROM search_history
UNION ALL
SELECT 'search_history' AS "table", 'pin_image_url' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(pin_image_url) AS BIGINT) AS null_count, CAST(count(DISTINCT pin_image_url) AS BIGINT) AS distinct_count,
       min(pin_image_url) AS min_value, max(pin_image_url) AS max_value
FROM search_history
UNION ALL
SELECT 'search_area_history' AS "table", 'created_at' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(created_at) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count,
       strftime(timezone('UTC', min(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM search_area_history
UNION ALL
SELECT 'search_area_history' AS "table", 'user_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(user_id) AS BIGINT) AS null_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count,
       min(user_id) AS min_value, max(user_id) AS max_value
FROM search_area_history
UNION ALL
SELECT 'search_area_history' AS "table", 'item_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(item_id) AS BIGINT) AS null_count, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_count,
       min(item_id) AS min_value, max(item_id) AS max_value
FROM search_area_history
UNION ALL
SELECT 'search_area_history' AS "table", 'text' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(text) AS BIGINT) AS null_count, CAST(count(DISTINCT text) AS BIGINT) AS distinct_count,
       min(text) AS min_value, max(text) AS max_value
FROM search_area_history
UNION ALL
SELECT 'search_area_history' AS "table", 'original_image_url' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(original_image_url) AS BIGINT) AS null_count, CAST(count(DISTINCT original_image_url) AS BIGINT) AS distinct_count,
       min(original_image_url) AS min_value, max(original_image_url) AS max_value
FROM search_area_history
UNION ALL
SELECT 'click_out' AS "table", 'created_at' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(created_at) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count,
       strftime(timezone('UTC', min(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM click_out
UNION ALL
SELECT 'click_out' AS "table", 'user_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(user_id) AS BIGINT) AS null_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count,
       min(user_id) AS min_value, max(user_id) AS max_value
FROM click_out
UNION ALL
SELECT 'click_out' AS "table", 'item_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(item_id) AS BIGINT) AS null_count, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_count,
       min(item_id) AS min_value, max(item_id) AS max_value
FROM click_out
UNION ALL
SELECT 'saved' AS "table", 'created_at' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(created_at) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count,
       strftime(timezone('UTC', min(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(created_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM saved
UNION ALL
SELECT 'saved' AS "table", 'user_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(user_id) AS BIGINT) AS null_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count,
       min(user_id) AS min_value, max(user_id) AS max_value
FROM saved
UNION ALL
SELECT 'saved' AS "table", 'item_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(item_id) AS BIGINT) AS null_count, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_count,
       min(item_id) AS min_value, max(item_id) AS max_value
FROM saved
UNION ALL
SELECT 'excluded_user_ids' AS "table", 'user_id' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(user_id) AS BIGINT) AS null_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count,
       min(user_id) AS min_value, max(user_id) AS max_value
FROM excluded_user_ids
UNION ALL
SELECT 'excluded_user_ids' AS "table", 'added_at' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(added_at) AS BIGINT) AS null_count, CAST(count(DISTINCT added_at) AS BIGINT) AS distinct_count,
       strftime(timezone('UTC', min(added_at)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(added_at)), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM excluded_user_ids
UNION ALL
SELECT 'excluded_user_ids' AS "table", 'note' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(note) AS BIGINT) AS null_count, CAST(count(DISTINCT note) AS BIGINT) AS distinct_count,
       min(note) AS min_value, max(note) AS max_value
FROM excluded_user_ids
