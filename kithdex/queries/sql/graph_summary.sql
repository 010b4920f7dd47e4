WITH totals AS (
    SELECT (SELECT count(*) FROM stored_links WHERE user_id <> friend_id) AS n_links,
           count(DISTINCT m.user_id) AS n_users, count(*) // 2 AS n_friendships,
           CAST(coalesce(sum(n_mutual), 0) // 6 AS BIGINT) AS n_triangles,
           sum(a.n_friends - 1) / 2 AS n_wedges, corr(a.n_friends, b.n_friends) AS correlation
    FROM edge_mutuals m
    JOIN degrees a ON a.user_id = m.user_id
    JOIN degrees b ON b.user_id = m.friend_id
)
SELECT n_links, n_users, n_friendships, 2 * n_friendships / nullif(n_links, 0) AS reciprocity,
       n_triangles, 3 * n_triangles / nullif(n_wedges, 0) AS transitivity,
       CASE WHEN isfinite(correlation) THEN correlation END AS assortativity
FROM totals
