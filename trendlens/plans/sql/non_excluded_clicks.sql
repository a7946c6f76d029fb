SELECT created_at, user_id, item_id FROM click_out WHERE user_id NOT IN (SELECT user_id FROM excluded_user_ids)
