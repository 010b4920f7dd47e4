SELECT * FROM suggested
