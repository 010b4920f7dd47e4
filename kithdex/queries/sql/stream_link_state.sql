SELECT user_id, friend_id, op = 'add' AS is_listed, event_time AS changed_at,
       event_id AS last_event_id
FROM deciding_events
