SELECT e.user_id, e.friend_id,
       make_date(2021, month(dob), 1) + CAST(day(dob) - 1 AS INTEGER) AS birthday,
       2021 - year(dob) AS new_age
FROM edges e JOIN dated_profiles p ON p.user_id = e.friend_id
WHERE year(dob) < 2021 AND birthday BETWEEN DATE '2021-02-25' AND DATE '2021-03-03'
