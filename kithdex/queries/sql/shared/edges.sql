-- Each friendship from both sides.
SELECT user_id, friend_id FROM stored_links WHERE user_id <> friend_id
INTERSECT
SELECT friend_id, user_id FROM stored_links
