WITH stored AS (
    SELECT user_id, [nullif(x, '') FOR x IN [first_name, last_name, street, city, province,
                                             postcode, country, username, dob_raw]] AS before
    FROM current_profiles
), incoming AS (
    SELECT user_id, [nullif(x, '') FOR x IN fields[2:10]] AS after FROM exported_profiles
), merged AS (
    SELECT *, coalesce(after, before) AS f FROM stored FULL JOIN incoming USING (user_id)
)
SELECT user_id, f[1] AS first_name, f[2] AS last_name, f[3] AS street, f[4] AS city,
       f[5] AS province, f[6] AS postcode, f[7] AS country, f[8] AS username, f[9] AS dob_raw,
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN after IS NULL THEN 'kept'
            WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged
