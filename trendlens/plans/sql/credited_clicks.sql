-- Clean search rows credited with a click, with the delay to the first click in whole seconds.
SELECT q.is_image_area, q.item_id, q.user_id,
       (epoch_us(c.created_at) - epoch_us(q.created_at)) // 1000000 AS delay
FROM {{clean_searches}} q
JOIN {{first_clicks}} c ON q.user_id = c.user_id AND q.item_id = c.item_id AND c.created_at >= q.created_at
