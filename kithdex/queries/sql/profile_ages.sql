SELECT user_id, dob_raw, dob,
       (20210228 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000 AS age, birth_year
FROM dated_profiles
