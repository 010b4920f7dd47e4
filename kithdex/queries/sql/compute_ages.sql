SELECT user_id, dob_raw, dob, age FROM exported_profiles JOIN birth_dates USING (dob_raw)
