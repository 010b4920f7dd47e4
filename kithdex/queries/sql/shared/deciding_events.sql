SELECT * FROM usable_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, friend_id ORDER BY event_time DESC, event_id DESC) = 1
