SELECT * FROM current_profiles LEFT JOIN birth_dates USING (dob_raw)
