SELECT * FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
