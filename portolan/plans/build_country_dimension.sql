SELECT * FROM dim
