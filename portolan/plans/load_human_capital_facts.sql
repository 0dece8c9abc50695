SELECT * FROM hc
