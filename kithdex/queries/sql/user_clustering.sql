SELECT user_id, count(*) AS n_friends, CAST(sum(n_mutual) // 2 AS BIGINT) AS n_triangles,
       coalesce(sum(n_mutual) / nullif(count(*) * (count(*) - 1), 0), 0) AS clustering
FROM edge_mutuals
GROUP BY user_id
