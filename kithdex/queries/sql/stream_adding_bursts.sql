WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM adds
), sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
                  PARTITION BY user_id ORDER BY event_time, event_id) AS session_no
    FROM pauses
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_adds, count(DISTINCT friend_id) AS n_targets
FROM sessions
GROUP BY user_id, session_no
HAVING n_targets >= 20
