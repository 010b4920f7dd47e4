SELECT *, row_number() OVER (ORDER BY key) AS line_no
FROM (SELECT user_a, user_b, concat(user_a, ',', user_b) AS key FROM stored_pairs)
