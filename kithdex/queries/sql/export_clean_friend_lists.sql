SELECT user_id, row_number() OVER (ORDER BY CAST(user_id AS VARCHAR)) AS line_no,
       concat(user_id, chr(9), string_agg(friend_id, ',' ORDER BY friend_id)) AS line
FROM edges
WHERE user_id IN (SELECT user_id FROM user_profiles)
  AND friend_id IN (SELECT user_id FROM user_profiles)
GROUP BY user_id
