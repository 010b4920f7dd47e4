SELECT * FROM namesake_accounts
