-- What each birth date text means. Ages are taken on 2020-12-31.
WITH texts AS (
    SELECT dob_raw FROM user_profiles UNION SELECT dob_raw FROM parsed_user_lines
), numbers AS (
    SELECT dob_raw,
           [CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN string_split(dob_raw, '/')] AS n
    FROM texts
)
SELECT dob_raw, n[3] AS birth_year,
       CASE WHEN n[3] BETWEEN 1 AND 9999 THEN TRY(make_date(n[3], n[1], n[2])) END AS dob,
       (20201231 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000 AS age
FROM numbers
