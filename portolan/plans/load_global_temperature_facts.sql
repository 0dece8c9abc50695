SELECT * FROM gtemp
