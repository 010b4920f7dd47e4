SELECT e.user_id, count(*) AS n_friends, count(age) AS n_aged, min(age) AS min_age,
       max(age) AS max_age, avg(age) AS mean_age, quantile_cont(age, 0.5) AS median_age,
       first(friend_id ORDER BY dob DESC, friend_id) FILTER (dob IS NOT NULL) AS youngest_friend_id
FROM edges e LEFT JOIN dated_profiles p ON p.user_id = e.friend_id
GROUP BY e.user_id
