WITH changes AS (
    SELECT user_id, friend_id, event_time, event_id, op FROM usable_events
    UNION ALL
    SELECT user_id, friend_id, TIMESTAMP '-infinity', 0, 'add' FROM stored_links
), spans AS (
    SELECT user_id, friend_id, event_time AS since,
           lead(event_time, 1, TIMESTAMP 'infinity') OVER (
               PARTITION BY user_id, friend_id ORDER BY event_time, event_id) AS until
    FROM changes
    QUALIFY op = 'add'
), common AS (
    SELECT event_id, count(*) AS n
    FROM adds e
    JOIN spans a ON a.user_id = e.user_id
    JOIN spans b ON b.user_id = e.friend_id AND b.friend_id = a.friend_id
    WHERE a.friend_id NOT IN (e.user_id, e.friend_id)
      AND greatest(a.since, b.since) < event_time AND event_time <= least(a.until, b.until)
    GROUP BY event_id
)
SELECT event_id, coalesce(n, 0) AS n_mutual, back.user_id IS NOT NULL AS was_listed_back
FROM adds e
LEFT JOIN common USING (event_id)
LEFT JOIN spans back ON back.user_id = e.friend_id AND back.friend_id = e.user_id
                    AND back.since < event_time AND event_time <= back.until
WHERE e.user_id <> e.friend_id
