SELECT DISTINCT event_id, user_id, friend_id, op,
       make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM link_events
WHERE friend_id IS NOT NULL AND event_time IS NOT NULL AND op IN ('add', 'remove')
