SELECT DISTINCT least(user_id, other_id) AS user_a, greatest(user_id, other_id) AS user_b
FROM pair_requests
WHERE user_id IS NOT NULL AND other_id IS NOT NULL
