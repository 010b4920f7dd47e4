SELECT user_id, dob_raw, birth_year FROM exported_profiles JOIN birth_dates USING (dob_raw)
