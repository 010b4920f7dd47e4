WITH changes AS (
    SELECT user_id, friend_id, event_time AS since, arg_max(op, event_id) = 'add' AS is_listed
    FROM usable_events
    GROUP BY ALL
    UNION ALL
    SELECT user_id, friend_id, TIMESTAMP '-infinity', true FROM stored_links
), spells AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity')
                  OVER (PARTITION BY user_id, friend_id ORDER BY since) AS until
    FROM changes
), together AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b,
           greatest(a.since, b.since) AS since, least(a.until, b.until) AS until
    FROM spells a JOIN spells b ON a.user_id = b.friend_id AND b.user_id = a.friend_id
    WHERE a.user_id < b.user_id AND a.is_listed AND b.is_listed
        AND a.since < b.until AND b.since < a.until
), marked AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER (PARTITION BY user_a, user_b ORDER BY since)
                  AS is_new
    FROM together
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_a, user_b ORDER BY since) AS period_no
    FROM marked
)
SELECT user_a, user_b, period_no,
       nullif(min(since), TIMESTAMP '-infinity') AS started_at,
       nullif(max(until), TIMESTAMP 'infinity') AS ended_at
FROM numbered
GROUP BY ALL
