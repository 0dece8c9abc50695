SELECT * FROM ctemp
