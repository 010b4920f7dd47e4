SELECT user_id, friend_id, s.user_id IS NOT NULL AS was_stored, event_time AS added_at
FROM stored_links s FULL JOIN deciding_events USING (user_id, friend_id)
WHERE op IS DISTINCT FROM 'remove'
