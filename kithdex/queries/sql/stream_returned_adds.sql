SELECT a.event_id, a.user_id, a.friend_id, r.event_id AS reply_event_id,
       (epoch_us(r.event_time) - epoch_us(a.event_time)) // 1000000 AS wait_seconds
FROM adds a JOIN adds r ON r.user_id = a.friend_id AND r.friend_id = a.user_id
WHERE a.user_id <> a.friend_id
  AND (r.event_time, r.event_id) > (a.event_time, a.event_id)
  AND r.event_time <= a.event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY r.event_time, r.event_id) = 1
