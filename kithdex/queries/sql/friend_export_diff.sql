SELECT user_id, friend_id,
       CASE WHEN s.user_id IS NULL THEN 'gained' ELSE 'lost' END AS change_type,
       user_id IN (SELECT user_id FROM exported_lists) AS user_in_export
FROM exported_links e FULL JOIN stored_links s USING (user_id, friend_id)
WHERE e.user_id IS NULL OR s.user_id IS NULL
