SELECT seq, created, created::DATE AS date, strftime(created, '%H:%M:%S') AS time FROM bills
