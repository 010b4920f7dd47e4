WITH residents AS (
    SELECT user_id, province || '/' || city AS location,
           count(*) OVER (PARTITION BY province || '/' || city) AS n
    FROM current_profiles
    WHERE province <> '' AND city <> ''
)
SELECT a.location AS location_a, b.location AS location_b, count(*) AS n_friendships,
       count(*) / CASE WHEN a.location = b.location THEN a.n * (a.n - 1) / 2 ELSE a.n * b.n END
           AS density
FROM edges e
JOIN residents a ON a.user_id = e.user_id
JOIN residents b ON b.user_id = e.friend_id
WHERE (a.location, a.user_id) < (b.location, b.user_id)
GROUP BY a.location, b.location, a.n, b.n
