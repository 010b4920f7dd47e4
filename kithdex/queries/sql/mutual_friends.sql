SELECT * FROM mutual_friends_report
