WITH targets AS (
    SELECT user_id, friend_id AS candidate_id FROM adds WHERE user_id <> friend_id
    EXCEPT
    SELECT * FROM edges
), totals AS (
    SELECT list_length,
           (SELECT count(*) FROM suggested WHERE place <= list_length) AS n_suggested,
           (SELECT count(*) FROM suggested NATURAL JOIN targets WHERE place <= list_length) AS n_hits,
           (SELECT count(*) FROM targets) AS n_targets
    FROM range(1, 11) lengths(list_length)
)
SELECT *, n_hits / nullif(n_suggested, 0) AS hit_share, n_hits / nullif(n_targets, 0) AS recall
FROM totals
