SELECT * FROM youngest_age_report
