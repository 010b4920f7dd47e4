WITH RECURSIVE reaches AS (
    SELECT user_id, friend_id FROM edges UNION SELECT user_id, user_id FROM edges
), choices AS (
    SELECT 0::BIGINT AS place, NULL::BIGINT AS user_id, 0::BIGINT AS n_new, []::BIGINT[] AS reached
    UNION ALL
    SELECT place + 1, r.user_id, count(*), list_concat(any_value(reached), list(friend_id))
    FROM choices JOIN reaches r ON NOT list_contains(reached, friend_id)
    WHERE place < 100
    GROUP BY place, r.user_id
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, r.user_id) = 1
)
SELECT place, user_id, n_new, len(reached) AS n_reached FROM choices WHERE place > 0
