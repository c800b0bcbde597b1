-- uses: history, star
SELECT * FROM song_rows
