SELECT * FROM birthdate_report
