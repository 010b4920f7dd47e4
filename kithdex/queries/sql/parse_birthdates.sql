SELECT user_id, dob_raw, dob FROM exported_profiles JOIN birth_dates USING (dob_raw)
