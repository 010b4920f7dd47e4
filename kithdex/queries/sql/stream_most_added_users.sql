WITH counts AS (
    SELECT CAST(CAST(event_time AS DATE) - days_back AS TIMESTAMP) AS window_start, friend_id,
           count(*) AS n_adds
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM adds)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_adds DESC, friend_id) AS place,
       friend_id, n_adds
FROM counts
QUALIFY place <= 10
