SELECT * FROM activity_log WHERE page = 'NextSong' AND userid IS NOT NULL
