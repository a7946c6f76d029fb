-- Window rows of each search log by the first rule that drops them.
SELECT CASE WHEN is_image_area THEN 'search_area_history' ELSE 'search_history' END AS source,
       CASE WHEN user_id IS NULL THEN 'anonymous'
            WHEN (user_id NOT IN (SELECT user_id FROM excluded_user_ids)) IS NOT TRUE THEN 'excluded'
            WHEN text IS NULL OR regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$$', '', 'g') = ''
              THEN 'blank_text'
            ELSE 'kept' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM {{unified_searches}} u
WHERE created_at >= TIMESTAMPTZ '$as_of' - INTERVAL ($lookback_hours) HOUR
GROUP BY 1, 2
