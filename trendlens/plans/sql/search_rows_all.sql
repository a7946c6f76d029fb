-- All search rows of known, non-excluded users with non-blank text, normalized, no time window.
SELECT coalesce(user_id, '') || '|' || coalesce(search_image_url, '') || '|' || t AS id,
       user_id, item_id, created_at, t AS text, is_image_area
FROM (
  SELECT *, lower(regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$$', '', 'g')) AS t
  FROM {{unified_searches}} u
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM excluded_user_ids)
) x
WHERE text IS NOT NULL AND t <> ''
