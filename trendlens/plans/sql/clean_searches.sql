-- Eligible rows with trimmed (Unicode white space), lower-cased text and the search key.
SELECT coalesce(user_id, '') || '|' || coalesce(search_image_url, '') || '|' || t AS id,
       user_id, item_id, created_at, t AS text, is_image_area
FROM (
  SELECT *, lower(regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$$', '', 'g')) AS t
  FROM {{eligible_searches}} e
) x
WHERE text IS NOT NULL AND t <> ''
