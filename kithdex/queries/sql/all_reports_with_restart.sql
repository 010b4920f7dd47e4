WITH written (job, key, value) AS (
    SELECT 'mutual_friends', concat(user_a, ',', user_b), mutual_friends FROM mutual_friends_report
    UNION ALL
    SELECT 'shared_friend_birthdates', concat(user_a, ',', user_b),
           concat(birthdates, ', ', n_born_after)
    FROM birthdate_report
    UNION ALL
    SELECT 'youngest_friend_age', concat(user_id), concat(min_age) FROM youngest_age_report
    UNION ALL
    SELECT 'inverted_index', token, postings FROM index_report
    UNION ALL
    SELECT 'most_frequent_tokens', concat('[', string_agg(token, ', ' ORDER BY token), ']'),
           concat(coalesce(max(n_postings), 0))
    FROM index_report
    WHERE n_postings = (SELECT max(n_postings) FROM index_report)
), jobs (job) AS (
    VALUES ('mutual_friends'), ('shared_friend_birthdates'), ('youngest_friend_age'),
           ('inverted_index'), ('most_frequent_tokens')
)
SELECT job, count(key) AS n_lines,
       CAST(coalesce(sum(strlen(key) + strlen(value) + 2), 0) AS BIGINT) AS n_bytes
FROM jobs LEFT JOIN written USING (job)
GROUP BY job
