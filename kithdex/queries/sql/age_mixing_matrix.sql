WITH cells AS (
    SELECT a.age // 10 * 10 AS user_band, b.age // 10 * 10 AS friend_band, count(*) AS n_links
    FROM edges e
    JOIN dated_profiles a ON a.user_id = e.user_id
    JOIN dated_profiles b ON b.user_id = e.friend_id
    WHERE a.age BETWEEN 0 AND 120 AND b.age BETWEEN 0 AND 120
    GROUP BY ALL
)
SELECT *, n_links / sum(n_links) OVER (PARTITION BY user_band) AS share,
       share / (sum(n_links) OVER (PARTITION BY friend_band) / sum(n_links) OVER ()) AS lift
FROM cells
