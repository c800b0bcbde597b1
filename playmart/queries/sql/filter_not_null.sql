SELECT * FROM song_catalog WHERE song_id IS NOT NULL
